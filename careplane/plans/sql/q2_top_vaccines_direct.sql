-- Five most common vaccine labels over every valid object line; uncoded lines are 'Unknown'.
WITH parsed AS (
    SELECT CASE WHEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> ''
                 AND json_valid(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))
                THEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS doc
    FROM immunization_ndjson
), labelled AS (
    SELECT coalesce(
               nullif(CASE WHEN json_type(doc, '$.vaccineCode.coding[0].display') = 'VARCHAR'
                           THEN json_extract_string(doc, '$.vaccineCode.coding[0].display') END, ''),
               nullif(CASE WHEN json_type(doc, '$.vaccineCode.coding[0].code') = 'VARCHAR'
                           THEN json_extract_string(doc, '$.vaccineCode.coding[0].code') END, ''),
               'Unknown') AS vaccine_name
    FROM parsed WHERE json_type(doc) = 'OBJECT'
), counted AS (
    SELECT vaccine_name, count(*) AS administrations FROM labelled GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY administrations DESC, vaccine_name) AS INTEGER) AS rank,
       vaccine_name, administrations
FROM counted
ORDER BY administrations DESC, vaccine_name
LIMIT 5
