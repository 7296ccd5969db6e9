-- One typed row per loaded immunization with its first vaccine coding.
WITH trimmed AS (
    SELECT line_id, exported_at, trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS t FROM immunization_ndjson
), parsed AS (
    SELECT line_id, exported_at, t, CASE WHEN t <> '' AND json_valid(t) THEN t END AS doc FROM trimmed
), kept AS (
    SELECT line_id, exported_at, t, doc, json_extract_string(doc, '$.id') AS id
    FROM parsed
    WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.id') = 'VARCHAR'
      AND json_extract_string(doc, '$.id') <> ''
      AND json_type(doc, '$.patient.reference') = 'VARCHAR'
), current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, line_id DESC) AS rn FROM kept)
    WHERE rn = 1
), texts AS (
    SELECT id, t, json_extract_string(doc, '$.patient.reference') AS patient_reference, CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN json_extract_string(doc, '$.status') END AS status,
           CASE WHEN json_type(doc, '$.occurrenceDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.occurrenceDateTime') END AS occurrence_text, CASE WHEN json_type(doc, '$.vaccineCode.coding[0].system') = 'VARCHAR' THEN json_extract_string(doc, '$.vaccineCode.coding[0].system') END AS cvx_system,
           CASE WHEN json_type(doc, '$.vaccineCode.coding[0].code') = 'VARCHAR' THEN json_extract_string(doc, '$.vaccineCode.coding[0].code') END AS cvx_code, CASE WHEN json_type(doc, '$.vaccineCode.coding[0].display') = 'VARCHAR' THEN json_extract_string(doc, '$.vaccineCode.coding[0].display') END AS vaccine_display
    FROM current
)
SELECT id AS immunization_id, patient_reference, status,
       CASE WHEN occurrence_text IS NULL THEN NULL
                WHEN length(occurrence_text) = 4 THEN CAST(occurrence_text || '-01-01 00:00:00+00' AS TIMESTAMPTZ)
                WHEN length(occurrence_text) = 7 THEN CAST(occurrence_text || '-01 00:00:00+00' AS TIMESTAMPTZ)
                WHEN length(occurrence_text) = 10 THEN CAST(occurrence_text || ' 00:00:00+00' AS TIMESTAMPTZ)
                WHEN substr(occurrence_text, 11, 1) = 'T' AND substr(occurrence_text, 17, 3) = ':60'
                    THEN CAST(substr(occurrence_text, 1, 17) || '59' || substr(occurrence_text, 20) AS TIMESTAMPTZ) + INTERVAL 1 SECOND
                ELSE CAST(occurrence_text AS TIMESTAMPTZ) END AS occurrence_at,
       cvx_system, cvx_code, vaccine_display, t AS resource
FROM texts
