-- Distinct patient ids (text after the first '/') with an influenza vaccine line.
WITH imm_objects AS (
    SELECT line_id, exported_at, doc FROM (
        SELECT line_id, exported_at,
               CASE WHEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AND json_valid(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) THEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS doc
        FROM immunization_ndjson)
    WHERE json_type(doc) = 'OBJECT'
)
SELECT DISTINCT nullif(CASE WHEN strpos(CASE WHEN json_type(doc, '$.patient.reference') = 'VARCHAR' THEN json_extract_string(doc, '$.patient.reference') END, '/') > 0 THEN substr(CASE WHEN json_type(doc, '$.patient.reference') = 'VARCHAR' THEN json_extract_string(doc, '$.patient.reference') END, strpos(CASE WHEN json_type(doc, '$.patient.reference') = 'VARCHAR' THEN json_extract_string(doc, '$.patient.reference') END, '/') + 1) END, '') AS patient_id
FROM imm_objects
WHERE coalesce(json_array_length(doc, '$.vaccineCode.coding'), 0) > 0
  AND json_type(doc, '$.vaccineCode.coding') = 'ARRAY'
  AND nullif(CASE WHEN strpos(CASE WHEN json_type(doc, '$.patient.reference') = 'VARCHAR' THEN json_extract_string(doc, '$.patient.reference') END, '/') > 0 THEN substr(CASE WHEN json_type(doc, '$.patient.reference') = 'VARCHAR' THEN json_extract_string(doc, '$.patient.reference') END, strpos(CASE WHEN json_type(doc, '$.patient.reference') = 'VARCHAR' THEN json_extract_string(doc, '$.patient.reference') END, '/') + 1) END, '') IS NOT NULL
  AND (contains(lower(coalesce(CASE WHEN json_type(doc, '$.vaccineCode.coding[0].display') = 'VARCHAR' THEN json_extract_string(doc, '$.vaccineCode.coding[0].display') END, '')), 'influenza') OR coalesce(CASE WHEN json_type(doc, '$.vaccineCode.coding[0].code') = 'VARCHAR' THEN json_extract_string(doc, '$.vaccineCode.coding[0].code') END = '140', false))
