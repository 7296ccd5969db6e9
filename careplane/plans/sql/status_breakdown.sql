-- Loaded resources (last landed ok line per id; facts need a string patient reference) per type and status.
WITH landed AS (
    SELECT 'Patient' AS resource_type, NULL AS member, * FROM patient_ndjson
    UNION ALL SELECT 'Immunization', 'patient', * FROM immunization_ndjson
    UNION ALL SELECT 'Observation', 'subject', * FROM observation_ndjson
    UNION ALL SELECT 'DiagnosticReport', 'subject', * FROM report_ndjson
), parsed AS (
    SELECT resource_type, member, line_id, exported_at,
           CASE WHEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> ''
                 AND json_valid(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))
                THEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS doc
    FROM landed
), kept AS (
    SELECT resource_type, line_id, exported_at, doc, json_extract_string(doc, '$.id') AS id
    FROM parsed
    WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.id') = 'VARCHAR' AND json_extract_string(doc, '$.id') <> ''
      AND (member IS NULL OR json_type(doc, '$.' || member || '.reference') = 'VARCHAR')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY resource_type, id ORDER BY exported_at DESC, line_id DESC) AS rn
    FROM kept
)
SELECT resource_type,
       CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN json_extract_string(doc, '$.status') END AS status,
       count(*) AS rows
FROM ranked WHERE rn = 1
GROUP BY 1, 2
