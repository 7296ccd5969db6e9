-- One typed row per loaded patient (last landed ok line per id).
WITH trimmed AS (
    SELECT line_id, exported_at, trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS t FROM patient_ndjson
), parsed AS (
    SELECT line_id, exported_at, t, CASE WHEN t <> '' AND json_valid(t) THEN t END AS doc FROM trimmed
), kept AS (
    SELECT line_id, exported_at, t, doc, json_extract_string(doc, '$.id') AS id
    FROM parsed
    WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.id') = 'VARCHAR'
      AND json_extract_string(doc, '$.id') <> ''
), current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, line_id DESC) AS rn FROM kept)
    WHERE rn = 1
), texts AS (
    SELECT id, t, CASE WHEN json_type(doc, '$.gender') = 'VARCHAR' THEN json_extract_string(doc, '$.gender') END AS gender, CASE WHEN json_type(doc, '$.birthDate') = 'VARCHAR' THEN json_extract_string(doc, '$.birthDate') END AS birth_text,
           CASE WHEN json_type(doc, '$.deceasedDateTime') = 'VARCHAR' THEN json_extract_string(doc, '$.deceasedDateTime') END AS deceased_text, CASE WHEN json_type(doc, '$.name[0].family') = 'VARCHAR' THEN json_extract_string(doc, '$.name[0].family') END AS family_name,
           CASE WHEN json_type(doc, '$.name[0].given[0]') = 'VARCHAR' THEN json_extract_string(doc, '$.name[0].given[0]') END AS given_name
    FROM current
)
SELECT id AS patient_id, gender,
       CASE WHEN birth_text IS NULL THEN NULL
                WHEN length(birth_text) = 4 THEN CAST(birth_text || '-01-01' AS DATE)
                WHEN length(birth_text) = 7 THEN CAST(birth_text || '-01' AS DATE)
                ELSE CAST(birth_text AS DATE) END AS birth_date,
       CASE WHEN deceased_text IS NULL THEN NULL
                WHEN length(deceased_text) = 4 THEN CAST(deceased_text || '-01-01 00:00:00+00' AS TIMESTAMPTZ)
                WHEN length(deceased_text) = 7 THEN CAST(deceased_text || '-01 00:00:00+00' AS TIMESTAMPTZ)
                WHEN length(deceased_text) = 10 THEN CAST(deceased_text || ' 00:00:00+00' AS TIMESTAMPTZ)
                WHEN substr(deceased_text, 11, 1) = 'T' AND substr(deceased_text, 17, 3) = ':60'
                    THEN CAST(substr(deceased_text, 1, 17) || '59' || substr(deceased_text, 20) AS TIMESTAMPTZ) + INTERVAL 1 SECOND
                ELSE CAST(deceased_text AS TIMESTAMPTZ) END AS deceased_at,
       family_name, given_name, t AS resource
FROM texts
