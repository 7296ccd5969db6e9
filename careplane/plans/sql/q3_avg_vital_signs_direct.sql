-- Mean vital-sign lines over every patient id on the roster (zeros included), and the roster size.
WITH pat_objects AS (
    SELECT line_id, exported_at, doc FROM (
        SELECT line_id, exported_at,
               CASE WHEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AND json_valid(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) THEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS doc
        FROM patient_ndjson)
    WHERE json_type(doc) = 'OBJECT'
), obs_objects AS (
    SELECT line_id, exported_at, doc FROM (
        SELECT line_id, exported_at,
               CASE WHEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AND json_valid(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) THEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS doc
        FROM observation_ndjson)
    WHERE json_type(doc) = 'OBJECT'
), roster AS (
    SELECT DISTINCT json_extract_string(doc, '$.id') AS patient_id FROM pat_objects
    WHERE json_type(doc, '$.id') = 'VARCHAR' AND json_extract_string(doc, '$.id') <> ''
), vitals AS (
    SELECT nullif(CASE WHEN strpos(CASE WHEN json_type(doc, '$.subject.reference') = 'VARCHAR' THEN json_extract_string(doc, '$.subject.reference') END, '/') > 0 THEN substr(CASE WHEN json_type(doc, '$.subject.reference') = 'VARCHAR' THEN json_extract_string(doc, '$.subject.reference') END, strpos(CASE WHEN json_type(doc, '$.subject.reference') = 'VARCHAR' THEN json_extract_string(doc, '$.subject.reference') END, '/') + 1) END, '') AS patient_id, count(*) AS n FROM obs_objects
    WHERE CASE WHEN json_type(doc, '$.category[0].coding[0].code') = 'VARCHAR' THEN json_extract_string(doc, '$.category[0].coding[0].code') END = 'vital-signs' AND nullif(CASE WHEN strpos(CASE WHEN json_type(doc, '$.subject.reference') = 'VARCHAR' THEN json_extract_string(doc, '$.subject.reference') END, '/') > 0 THEN substr(CASE WHEN json_type(doc, '$.subject.reference') = 'VARCHAR' THEN json_extract_string(doc, '$.subject.reference') END, strpos(CASE WHEN json_type(doc, '$.subject.reference') = 'VARCHAR' THEN json_extract_string(doc, '$.subject.reference') END, '/') + 1) END, '') IS NOT NULL
    GROUP BY 1
), totals AS (
    SELECT coalesce(sum(v.n), 0) AS total, count(*) AS patients
    FROM roster r LEFT JOIN vitals v ON v.patient_id = r.patient_id
)
SELECT CAST(CASE WHEN patients > 0 THEN CAST((200 * total + patients) // (2 * patients) AS DECIMAL(38, 0)) / 100
                 ELSE 0 END AS DECIMAL(10, 2)) AS avg_vital_signs,
       patients
FROM totals
