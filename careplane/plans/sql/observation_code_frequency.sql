-- Per first category and first code of loaded observations: rows, distinct referenced ids, time span.
WITH obs_objects AS (
    SELECT line_id, exported_at, doc FROM (
        SELECT line_id, exported_at,
               CASE WHEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AND json_valid(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) THEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS doc
        FROM observation_ndjson)
    WHERE json_type(doc) = 'OBJECT'
), obs_current AS (
    SELECT * FROM (
        SELECT *, json_extract_string(doc, '$.id') AS id,
               row_number() OVER (PARTITION BY json_extract_string(doc, '$.id')
                                  ORDER BY exported_at DESC, line_id DESC) AS rn
        FROM obs_objects
        WHERE json_type(doc, '$.id') = 'VARCHAR' AND json_extract_string(doc, '$.id') <> '' AND json_type(doc, '$.subject.reference') = 'VARCHAR')
    WHERE rn = 1
), stg AS (
    SELECT CASE WHEN json_type(doc, '$.category[0].coding[0].code') = 'VARCHAR' THEN json_extract_string(doc, '$.category[0].coding[0].code') END AS category, CASE WHEN json_type(doc, '$.code.coding[0].code') = 'VARCHAR' THEN json_extract_string(doc, '$.code.coding[0].code') END AS code,
           split_part(json_extract_string(doc, '$.subject.reference'), '/', 2) AS patient_id,
           CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END AS effective_text
    FROM obs_current
), timed AS (
    SELECT category, code, patient_id, CASE WHEN effective_text IS NULL THEN NULL
                WHEN length(effective_text) = 4 THEN CAST(effective_text || '-01-01 00:00:00+00' AS TIMESTAMPTZ)
                WHEN length(effective_text) = 7 THEN CAST(effective_text || '-01 00:00:00+00' AS TIMESTAMPTZ)
                WHEN length(effective_text) = 10 THEN CAST(effective_text || ' 00:00:00+00' AS TIMESTAMPTZ)
                WHEN substr(effective_text, 11, 1) = 'T' AND substr(effective_text, 17, 3) = ':60'
                    THEN CAST(substr(effective_text, 1, 17) || '59' || substr(effective_text, 20) AS TIMESTAMPTZ) + INTERVAL 1 SECOND
                ELSE CAST(effective_text AS TIMESTAMPTZ) END AS effective_at FROM stg
)
SELECT category, code, count(*) AS rows, count(DISTINCT patient_id) AS patients,
       min(effective_at) AS first_at, max(effective_at) AS last_at
FROM timed GROUP BY 1, 2
