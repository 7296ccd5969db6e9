-- Claimed line counts per file against the distinct line numbers that landed.
WITH claimed AS (
    SELECT export_id, json_extract_string(detail, '$.file') AS file_name,
           max(CAST(json_extract(detail, '$.count') AS BIGINT)) AS claimed_count
    FROM export_log WHERE event_id = 'file_complete'
    GROUP BY 1, 2
), landed AS (
    SELECT export_id, file_name, count(DISTINCT line_no) AS landed_lines, count(*) AS landed_rows
    FROM (SELECT export_id, file_name, line_no FROM patient_ndjson
          UNION ALL SELECT export_id, file_name, line_no FROM immunization_ndjson
          UNION ALL SELECT export_id, file_name, line_no FROM observation_ndjson
          UNION ALL SELECT export_id, file_name, line_no FROM report_ndjson)
    GROUP BY 1, 2
)
SELECT coalesce(c.export_id, l.export_id) AS export_id, coalesce(c.file_name, l.file_name) AS file_name,
       c.claimed_count, l.landed_lines, l.landed_rows,
       CASE WHEN l.landed_lines IS NULL THEN 'missing_file'
            WHEN c.claimed_count IS NULL THEN 'unlisted'
            WHEN c.claimed_count = l.landed_lines THEN 'match'
            ELSE 'mismatch' END AS status
FROM claimed c FULL OUTER JOIN landed l ON c.export_id = l.export_id AND c.file_name = l.file_name
