-- Facts whose referenced id (second '/' field) matches no loaded patient, per type and id.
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
), rep_objects AS (
    SELECT line_id, exported_at, doc FROM (
        SELECT line_id, exported_at,
               CASE WHEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AND json_valid(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) THEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS doc
        FROM report_ndjson)
    WHERE json_type(doc) = 'OBJECT'
), rep_current AS (
    SELECT * FROM (
        SELECT *, json_extract_string(doc, '$.id') AS id,
               row_number() OVER (PARTITION BY json_extract_string(doc, '$.id')
                                  ORDER BY exported_at DESC, line_id DESC) AS rn
        FROM rep_objects
        WHERE json_type(doc, '$.id') = 'VARCHAR' AND json_extract_string(doc, '$.id') <> '' AND json_type(doc, '$.subject.reference') = 'VARCHAR')
    WHERE rn = 1
), facts AS (
    SELECT 'Immunization' AS resource_type, json_extract_string(doc, '$.patient.reference') AS reference FROM imm_current
    UNION ALL SELECT 'Observation', json_extract_string(doc, '$.subject.reference') FROM obs_current
    UNION ALL SELECT 'DiagnosticReport', json_extract_string(doc, '$.subject.reference') FROM rep_current
)
SELECT resource_type, split_part(reference, '/', 2) AS patient_id, count(*) AS rows, min(reference) AS example_reference
FROM facts
WHERE split_part(reference, '/', 2) NOT IN (SELECT id FROM pat_current)
GROUP BY 1, 2
