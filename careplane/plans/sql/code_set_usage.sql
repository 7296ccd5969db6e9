-- Per stored code-set entry: matching loaded facts and distinct referenced ids ('' counted).
WITH imm_objects AS (
    SELECT line_id, exported_at, doc FROM (
        SELECT line_id, exported_at,
               CASE WHEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AND json_valid(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) THEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS doc
        FROM immunization_ndjson)
    WHERE json_type(doc) = 'OBJECT'
), imm_current AS (
    SELECT * FROM (
        SELECT *, json_extract_string(doc, '$.id') AS id,
               row_number() OVER (PARTITION BY json_extract_string(doc, '$.id')
                                  ORDER BY exported_at DESC, line_id DESC) AS rn
        FROM imm_objects
        WHERE json_type(doc, '$.id') = 'VARCHAR' AND json_extract_string(doc, '$.id') <> '' AND json_type(doc, '$.patient.reference') = 'VARCHAR')
    WHERE rn = 1
), obs_objects AS (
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
), facts AS (
    SELECT 'cvx_code' AS target, CASE WHEN json_type(doc, '$.vaccineCode.coding[0].code') = 'VARCHAR' THEN json_extract_string(doc, '$.vaccineCode.coding[0].code') END AS code,
           split_part(json_extract_string(doc, '$.patient.reference'), '/', 2) AS patient_id FROM imm_current
    UNION ALL
    SELECT 'category', CASE WHEN json_type(doc, '$.category[0].coding[0].code') = 'VARCHAR' THEN json_extract_string(doc, '$.category[0].coding[0].code') END,
           split_part(json_extract_string(doc, '$.subject.reference'), '/', 2) FROM obs_current
    UNION ALL
    SELECT 'code', CASE WHEN json_type(doc, '$.code.coding[0].code') = 'VARCHAR' THEN json_extract_string(doc, '$.code.coding[0].code') END,
           split_part(json_extract_string(doc, '$.subject.reference'), '/', 2) FROM obs_current
), entries AS (
    SELECT entry_id, set_name, code,
           CASE set_name WHEN 'influenza_vaccine' THEN 'cvx_code' WHEN 'vital_signs_category' THEN 'category'
                ELSE 'code' END AS target
    FROM code_sets
)
SELECT e.entry_id, e.set_name, e.code, count(f.code) AS rows, count(DISTINCT f.patient_id) AS patients
FROM entries e LEFT JOIN facts f ON f.target = e.target AND f.code = e.code
GROUP BY 1, 2, 3
