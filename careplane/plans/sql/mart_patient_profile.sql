-- Per loaded patient: demographics with zero-filled immunization and vital-sign counts.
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
),
o_trimmed AS (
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
p_trimmed AS (
    SELECT line_id, exported_at, trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS t FROM patient_ndjson
), p_parsed AS (
    SELECT line_id, exported_at, t, CASE WHEN t <> '' AND json_valid(t) THEN t END AS doc FROM p_trimmed
), p_kept AS (
    SELECT line_id, exported_at, t, doc, json_extract_string(doc, '$.id') AS id
    FROM p_parsed
    WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.id') = 'VARCHAR'
      AND json_extract_string(doc, '$.id') <> ''
), p_current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, line_id DESC) AS rn FROM p_kept)
    WHERE rn = 1
), imm_counts AS (
    SELECT split_part(json_extract_string(doc, '$.patient.reference'), '/', 2) AS patient_id, count(*) AS n
    FROM current GROUP BY 1
), vital_counts AS (
    SELECT split_part(json_extract_string(doc, '$.subject.reference'), '/', 2) AS patient_id, count(*) AS n
    FROM o_current
    WHERE json_type(doc, '$.category[0].coding[0].code') = 'VARCHAR'
      AND json_extract_string(doc, '$.category[0].coding[0].code') = 'vital-signs'
    GROUP BY 1
), texts AS (
    SELECT id, CASE WHEN json_type(doc, '$.gender') = 'VARCHAR' THEN json_extract_string(doc, '$.gender') END AS gender, CASE WHEN json_type(doc, '$.birthDate') = 'VARCHAR' THEN json_extract_string(doc, '$.birthDate') END AS birth_text,
           CASE WHEN json_type(doc, '$.deceasedDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.deceasedDateTime') END AS deceased_text, CASE WHEN json_type(doc, '$.name[0].family') = 'VARCHAR' THEN json_extract_string(doc, '$.name[0].family') END AS family_name,
           CASE WHEN json_type(doc, '$.name[0].given[0]') = 'VARCHAR' THEN json_extract_string(doc, '$.name[0].given[0]') END AS given_name
    FROM p_current
)
SELECT p.id AS patient_id, p.gender,
       CASE WHEN p.birth_text IS NULL THEN NULL
                WHEN length(p.birth_text) = 4 THEN CAST(p.birth_text || '-01-01' AS DATE)
                WHEN length(p.birth_text) = 7 THEN CAST(p.birth_text || '-01' AS DATE)
                ELSE CAST(p.birth_text AS DATE) END AS birth_date,
       CASE WHEN p.deceased_text IS NULL THEN NULL
                WHEN length(p.deceased_text) = 4 THEN CAST(p.deceased_text || '-01-01 00:00:00+00' AS TIMESTAMPTZ)
                WHEN length(p.deceased_text) = 7 THEN CAST(p.deceased_text || '-01 00:00:00+00' AS TIMESTAMPTZ)
                WHEN length(p.deceased_text) = 10 THEN CAST(p.deceased_text || ' 00:00:00+00' AS TIMESTAMPTZ)
                WHEN substr(p.deceased_text, 11, 1) = 'T' AND substr(p.deceased_text, 17, 3) = ':60'
                    THEN CAST(substr(p.deceased_text, 1, 17) || '59' || substr(p.deceased_text, 20) AS TIMESTAMPTZ) + INTERVAL 1 SECOND
                ELSE CAST(p.deceased_text AS TIMESTAMPTZ) END AS deceased_at,
       p.family_name, p.given_name,
       coalesce(i.n, 0) AS immunization_count, coalesce(v.n, 0) AS vital_sign_observation_count
FROM texts p LEFT JOIN imm_counts i ON i.patient_id = p.id LEFT JOIN vital_counts v ON v.patient_id = p.id
