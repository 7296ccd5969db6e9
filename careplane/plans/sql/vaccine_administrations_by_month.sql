-- Per UTC month and vaccine name: administrations and distinct referenced ids.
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
), stg AS (
    SELECT coalesce(CASE WHEN json_type(doc, '$.vaccineCode.coding[0].display') = 'VARCHAR' THEN json_extract_string(doc, '$.vaccineCode.coding[0].display') END, CASE WHEN json_type(doc, '$.vaccineCode.coding[0].code') = 'VARCHAR' THEN json_extract_string(doc, '$.vaccineCode.coding[0].code') END) AS vaccine_name,
           split_part(json_extract_string(doc, '$.patient.reference'), '/', 2) AS patient_id,
           CASE WHEN json_type(doc, '$.occurrenceDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.occurrenceDateTime') END AS occurrence_text
    FROM imm_current
), timed AS (
    SELECT vaccine_name, patient_id, CASE WHEN occurrence_text IS NULL THEN NULL
                WHEN length(occurrence_text) = 4 THEN CAST(occurrence_text || '-01-01 00:00:00+00' AS TIMESTAMPTZ)
                WHEN length(occurrence_text) = 7 THEN CAST(occurrence_text || '-01 00:00:00+00' AS TIMESTAMPTZ)
                WHEN length(occurrence_text) = 10 THEN CAST(occurrence_text || ' 00:00:00+00' AS TIMESTAMPTZ)
                WHEN substr(occurrence_text, 11, 1) = 'T' AND substr(occurrence_text, 17, 3) = ':60'
                    THEN CAST(substr(occurrence_text, 1, 17) || '59' || substr(occurrence_text, 20) AS TIMESTAMPTZ) + INTERVAL 1 SECOND
                ELSE CAST(occurrence_text AS TIMESTAMPTZ) END AS occurrence_at FROM stg
)
SELECT CAST(date_trunc('month', CAST(occurrence_at AS DATE)) AS DATE) AS month, vaccine_name,
       count(*) AS administrations, count(DISTINCT patient_id) AS patients
FROM timed WHERE occurrence_at IS NOT NULL
GROUP BY 1, 2
