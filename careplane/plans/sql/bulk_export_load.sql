-- Per resource type: lines, blank, invalid, missing id, missing reference, repeated and loaded counts.
SELECT 'Patient' AS resource_type, count(*) AS lines,
           count(*) FILTER (WHERE t = '') AS blank_lines,
           count(*) FILTER (WHERE t <> '' AND (doc IS NULL OR json_type(doc) <> 'OBJECT')) AS invalid_lines,
           count(*) FILTER (WHERE json_type(doc) = 'OBJECT' AND NOT ok_id) AS missing_id,
           count(*) FILTER (WHERE json_type(doc) = 'OBJECT' AND ok_id AND NOT coalesce(true, false)) AS missing_reference,
           count(*) FILTER (WHERE json_type(doc) = 'OBJECT' AND ok_id AND coalesce(true, false))
             - count(DISTINCT CASE WHEN json_type(doc) = 'OBJECT' AND ok_id AND coalesce(true, false)
                                   THEN json_extract_string(doc, '$.id') END) AS repeated,
           count(DISTINCT CASE WHEN json_type(doc) = 'OBJECT' AND ok_id AND coalesce(true, false)
                               THEN json_extract_string(doc, '$.id') END) AS loaded
    FROM (SELECT t, doc, coalesce(json_type(doc, '$.id') = 'VARCHAR' AND json_extract_string(doc, '$.id') <> '', false) AS ok_id
          FROM (SELECT trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS t, CASE WHEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AND json_valid(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))
                                                  THEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS doc FROM patient_ndjson))
UNION ALL
SELECT 'Immunization' AS resource_type, count(*) AS lines,
           count(*) FILTER (WHERE t = '') AS blank_lines,
           count(*) FILTER (WHERE t <> '' AND (doc IS NULL OR json_type(doc) <> 'OBJECT')) AS invalid_lines,
           count(*) FILTER (WHERE json_type(doc) = 'OBJECT' AND NOT ok_id) AS missing_id,
           count(*) FILTER (WHERE json_type(doc) = 'OBJECT' AND ok_id AND NOT coalesce(json_type(doc, '$.patient.reference') = 'VARCHAR', false)) AS missing_reference,
           count(*) FILTER (WHERE json_type(doc) = 'OBJECT' AND ok_id AND coalesce(json_type(doc, '$.patient.reference') = 'VARCHAR', false))
             - count(DISTINCT CASE WHEN json_type(doc) = 'OBJECT' AND ok_id AND coalesce(json_type(doc, '$.patient.reference') = 'VARCHAR', false)
                                   THEN json_extract_string(doc, '$.id') END) AS repeated,
           count(DISTINCT CASE WHEN json_type(doc) = 'OBJECT' AND ok_id AND coalesce(json_type(doc, '$.patient.reference') = 'VARCHAR', false)
                               THEN json_extract_string(doc, '$.id') END) AS loaded
    FROM (SELECT t, doc, coalesce(json_type(doc, '$.id') = 'VARCHAR' AND json_extract_string(doc, '$.id') <> '', false) AS ok_id
          FROM (SELECT trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS t, CASE WHEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AND json_valid(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))
                                                  THEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS doc FROM immunization_ndjson))
UNION ALL
SELECT 'Observation' AS resource_type, count(*) AS lines,
           count(*) FILTER (WHERE t = '') AS blank_lines,
           count(*) FILTER (WHERE t <> '' AND (doc IS NULL OR json_type(doc) <> 'OBJECT')) AS invalid_lines,
           count(*) FILTER (WHERE json_type(doc) = 'OBJECT' AND NOT ok_id) AS missing_id,
           count(*) FILTER (WHERE json_type(doc) = 'OBJECT' AND ok_id AND NOT coalesce(json_type(doc, '$.subject.reference') = 'VARCHAR', false)) AS missing_reference,
           count(*) FILTER (WHERE json_type(doc) = 'OBJECT' AND ok_id AND coalesce(json_type(doc, '$.subject.reference') = 'VARCHAR', false))
             - count(DISTINCT CASE WHEN json_type(doc) = 'OBJECT' AND ok_id AND coalesce(json_type(doc, '$.subject.reference') = 'VARCHAR', false)
                                   THEN json_extract_string(doc, '$.id') END) AS repeated,
           count(DISTINCT CASE WHEN json_type(doc) = 'OBJECT' AND ok_id AND coalesce(json_type(doc, '$.subject.reference') = 'VARCHAR', false)
                               THEN json_extract_string(doc, '$.id') END) AS loaded
    FROM (SELECT t, doc, coalesce(json_type(doc, '$.id') = 'VARCHAR' AND json_extract_string(doc, '$.id') <> '', false) AS ok_id
          FROM (SELECT trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS t, CASE WHEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AND json_valid(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))
                                                  THEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS doc FROM observation_ndjson))
UNION ALL
SELECT 'DiagnosticReport' AS resource_type, count(*) AS lines,
           count(*) FILTER (WHERE t = '') AS blank_lines,
           count(*) FILTER (WHERE t <> '' AND (doc IS NULL OR json_type(doc) <> 'OBJECT')) AS invalid_lines,
           count(*) FILTER (WHERE json_type(doc) = 'OBJECT' AND NOT ok_id) AS missing_id,
           count(*) FILTER (WHERE json_type(doc) = 'OBJECT' AND ok_id AND NOT coalesce(json_type(doc, '$.subject.reference') = 'VARCHAR', false)) AS missing_reference,
           count(*) FILTER (WHERE json_type(doc) = 'OBJECT' AND ok_id AND coalesce(json_type(doc, '$.subject.reference') = 'VARCHAR', false))
             - count(DISTINCT CASE WHEN json_type(doc) = 'OBJECT' AND ok_id AND coalesce(json_type(doc, '$.subject.reference') = 'VARCHAR', false)
                                   THEN json_extract_string(doc, '$.id') END) AS repeated,
           count(DISTINCT CASE WHEN json_type(doc) = 'OBJECT' AND ok_id AND coalesce(json_type(doc, '$.subject.reference') = 'VARCHAR', false)
                               THEN json_extract_string(doc, '$.id') END) AS loaded
    FROM (SELECT t, doc, coalesce(json_type(doc, '$.id') = 'VARCHAR' AND json_extract_string(doc, '$.id') <> '', false) AS ok_id
          FROM (SELECT trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS t, CASE WHEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AND json_valid(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))
                                                  THEN trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS doc FROM report_ndjson))
