-- Mean vital-sign observations per referenced patient id, among ids that have any; rounded half up once.
WITH parsed AS (
    SELECT line_id, exported_at,
           CASE WHEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> ''
                 AND json_valid(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))
                THEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS doc
    FROM observation_ndjson
), kept AS (
    SELECT line_id, exported_at, doc, json_extract_string(doc, '$.id') AS id
    FROM parsed
    WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.id') = 'VARCHAR' AND json_extract_string(doc, '$.id') <> ''
      AND json_type(doc, '$.subject.reference') = 'VARCHAR'
), current AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, line_id DESC) AS rn FROM kept
), vitals AS (
    SELECT split_part(json_extract_string(doc, '$.subject.reference'), '/', 2) AS patient_id, count(*) AS n
    FROM current
    WHERE rn = 1 AND json_type(doc, '$.category[0].coding[0].code') = 'VARCHAR'
      AND json_extract_string(doc, '$.category[0].coding[0].code') = 'vital-signs'
    GROUP BY 1
)
SELECT CAST(CASE WHEN count(*) > 0
                 THEN CAST((200 * sum(n) + count(*)) // (2 * count(*)) AS DECIMAL(38, 0)) / 100 END
            AS DECIMAL(10, 2)) AS avg_vital_signs_per_patient
FROM vitals
