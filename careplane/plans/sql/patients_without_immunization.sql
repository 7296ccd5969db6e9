-- Loaded patients that no loaded immunization refers to (second '/' field).
WITH pat_objects AS (
    SELECT line_id, exported_at, doc FROM (
        SELECT line_id, exported_at,
               CASE WHEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AND json_valid(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) THEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS doc
        FROM patient_ndjson)
    WHERE json_type(doc) = 'OBJECT'
), pat_current AS (
    SELECT * FROM (
        SELECT *, json_extract_string(doc, '$.id') AS id,
               row_number() OVER (PARTITION BY json_extract_string(doc, '$.id')
                                  ORDER BY exported_at DESC, line_id DESC) AS rn
        FROM pat_objects
        WHERE json_type(doc, '$.id') = 'VARCHAR' AND json_extract_string(doc, '$.id') <> '')
    WHERE rn = 1
), imm_objects AS (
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
)
SELECT p.id AS patient_id FROM pat_current p
WHERE NOT EXISTS (SELECT 1 FROM imm_current i
                  WHERE split_part(json_extract_string(i.doc, '$.patient.reference'), '/', 2) = p.id)
