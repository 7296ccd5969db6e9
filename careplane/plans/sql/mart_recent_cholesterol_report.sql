-- Per patient, the newest report on a UTC day with one of their lipid labs; ties by smallest id.
WITH o_trimmed AS (
    SELECT line_id, exported_at, trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS t FROM observation_ndjson
), o_parsed AS (
    SELECT line_id, exported_at, t, CASE WHEN t <> '' AND json_valid(t) THEN t END AS doc FROM o_trimmed
), o_kept AS (
    SELECT line_id, exported_at, t, doc, json_extract_string(doc, '$.id') AS id
    FROM o_parsed
    WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.id') = 'VARCHAR'
      AND json_extract_string(doc, '$.id') <> ''
      AND json_type(doc, '$.subject.reference') = 'VARCHAR'
), o_current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, line_id DESC) AS rn FROM o_kept)
    WHERE rn = 1
),
r_trimmed AS (
    SELECT line_id, exported_at, trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS t FROM report_ndjson
), r_parsed AS (
    SELECT line_id, exported_at, t, CASE WHEN t <> '' AND json_valid(t) THEN t END AS doc FROM r_trimmed
), r_kept AS (
    SELECT line_id, exported_at, t, doc, json_extract_string(doc, '$.id') AS id
    FROM r_parsed
    WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.id') = 'VARCHAR'
      AND json_extract_string(doc, '$.id') <> ''
      AND json_type(doc, '$.subject.reference') = 'VARCHAR'
), r_current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, line_id DESC) AS rn FROM r_kept)
    WHERE rn = 1
), labs AS (
    SELECT DISTINCT split_part(json_extract_string(doc, '$.subject.reference'), '/', 2) AS patient_id,
           CAST(effective_at AS DATE) AS day
    FROM (SELECT doc, CASE WHEN CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END IS NULL THEN NULL
                WHEN length(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END) = 4 THEN CAST(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END || '-01-01 00:00:00+00' AS TIMESTAMPTZ)
                WHEN length(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END) = 7 THEN CAST(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END || '-01 00:00:00+00' AS TIMESTAMPTZ)
                WHEN length(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END) = 10 THEN CAST(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END || ' 00:00:00+00' AS TIMESTAMPTZ)
                WHEN substr(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END, 11, 1) = 'T' AND substr(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END, 17, 3) = ':60'
                    THEN CAST(substr(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END, 1, 17) || '59' || substr(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END, 20) AS TIMESTAMPTZ) + INTERVAL 1 SECOND
                ELSE CAST(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END AS TIMESTAMPTZ) END AS effective_at FROM o_current
          WHERE CASE WHEN json_type(doc, '$.code.coding[0].code') = 'VARCHAR' THEN json_extract_string(doc, '$.code.coding[0].code') END IN ('2093-3', '2089-1', '2571-8'))
    WHERE effective_at IS NOT NULL
), reports AS (
    SELECT id AS diagnostic_report_id, split_part(json_extract_string(doc, '$.subject.reference'), '/', 2) AS patient_id,
           CASE WHEN json_type(doc, '$.code.coding[0].code') = 'VARCHAR' THEN json_extract_string(doc, '$.code.coding[0].code') END AS code, t AS resource,
           CASE WHEN CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END IS NULL THEN NULL
                WHEN length(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END) = 4 THEN CAST(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END || '-01-01 00:00:00+00' AS TIMESTAMPTZ)
                WHEN length(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END) = 7 THEN CAST(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END || '-01 00:00:00+00' AS TIMESTAMPTZ)
                WHEN length(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END) = 10 THEN CAST(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END || ' 00:00:00+00' AS TIMESTAMPTZ)
                WHEN substr(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END, 11, 1) = 'T' AND substr(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END, 17, 3) = ':60'
                    THEN CAST(substr(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END, 1, 17) || '59' || substr(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END, 20) AS TIMESTAMPTZ) + INTERVAL 1 SECOND
                ELSE CAST(CASE WHEN json_type(doc, '$.effectiveDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.effectiveDateTime') END AS TIMESTAMPTZ) END AS effective_at
    FROM r_current
), ranked AS (
    SELECT r.*, row_number() OVER (PARTITION BY r.patient_id ORDER BY r.effective_at DESC, r.diagnostic_report_id) AS pick
    FROM reports r
    WHERE r.effective_at IS NOT NULL
      AND EXISTS (SELECT 1 FROM labs l WHERE l.patient_id = r.patient_id AND l.day = CAST(r.effective_at AS DATE))
)
SELECT patient_id, diagnostic_report_id, effective_at, code, resource FROM ranked WHERE pick = 1
