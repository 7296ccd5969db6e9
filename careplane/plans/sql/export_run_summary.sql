-- Per export run: kickoff and completion, delta flag, landed files and lines, error events.
WITH events AS (
    SELECT export_id,
           min(logged_at) FILTER (WHERE event_id = 'kickoff') AS kickoff_at,
           max(logged_at) FILTER (WHERE event_id = 'export_complete') AS completed_at,
           arg_min(coalesce(json_extract_string(detail, '$.exportUrl'), ''), (logged_at, log_id))
               FILTER (WHERE event_id = 'kickoff') AS kickoff_url,
           count(*) FILTER (WHERE event_id = 'error') AS errors
    FROM export_log GROUP BY 1
), landed AS (
    SELECT export_id, count(DISTINCT file_name) AS files, count(*) AS lines, max(exported_at) AS exported_at
    FROM (SELECT export_id, file_name, exported_at FROM patient_ndjson
          UNION ALL SELECT export_id, file_name, exported_at FROM immunization_ndjson
          UNION ALL SELECT export_id, file_name, exported_at FROM observation_ndjson
          UNION ALL SELECT export_id, file_name, exported_at FROM report_ndjson)
    GROUP BY 1
)
SELECT coalesce(e.export_id, l.export_id) AS export_id, e.kickoff_at, e.completed_at,
       CASE WHEN e.kickoff_at IS NOT NULL THEN contains(e.kickoff_url, '_since=') END AS is_delta,
       coalesce(l.files, 0) AS files, coalesce(l.lines, 0) AS lines, coalesce(e.errors, 0) AS errors,
       l.exported_at
FROM events e FULL OUTER JOIN landed l ON e.export_id = l.export_id
