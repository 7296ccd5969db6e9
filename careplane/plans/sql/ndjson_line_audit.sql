-- Every landed line with its status: blank, invalid, not_object, no_id or ok.
WITH landed AS (
    SELECT 'Patient' AS resource_type, * FROM patient_ndjson
    UNION ALL SELECT 'Immunization', * FROM immunization_ndjson
    UNION ALL SELECT 'Observation', * FROM observation_ndjson
    UNION ALL SELECT 'DiagnosticReport', * FROM report_ndjson
), trimmed AS (
    SELECT resource_type, line_id, export_id, file_name, line_no,
           trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS t
    FROM landed
), parsed AS (
    SELECT *, CASE WHEN t <> '' AND json_valid(t) THEN t END AS doc FROM trimmed
), classified AS (
    SELECT *,
           CASE WHEN t = '' THEN 'blank'
                WHEN doc IS NULL THEN 'invalid'
                WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
                WHEN coalesce(json_type(doc, '$.id'), '') <> 'VARCHAR'
                     OR json_extract_string(doc, '$.id') = '' THEN 'no_id'
                ELSE 'ok' END AS status
    FROM parsed
)
SELECT resource_type, line_id, export_id, file_name, line_no, status,
       CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.id') END AS doc_id
FROM classified
