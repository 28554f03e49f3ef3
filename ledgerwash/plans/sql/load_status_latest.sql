-- Current load state of every file in the lines or the load log.
WITH files AS (
  SELECT file_name FROM invoice_lines UNION SELECT file_name FROM load_log
), landed AS (
  SELECT file_name, max(landed_at) AS latest FROM invoice_lines GROUP BY file_name
), attempts AS (
  SELECT file_name, count(*) AS attempts,
    arg_max(lower(trim(status)), (started_at, run_id)) AS last_status,
    max(started_at) AS last_started,
    max(started_at) FILTER (WHERE lower(trim(status)) = 'ok') AS last_ok
  FROM load_log GROUP BY file_name
)
SELECT f.file_name, CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts, a.last_status, timezone('UTC', a.last_started) AS last_started,
  a.last_ok IS NOT NULL AS loaded,
  a.last_ok IS NULL OR coalesce(l.latest > a.last_ok, false) AS needs_load
FROM files f LEFT JOIN landed l USING (file_name) LEFT JOIN attempts a USING (file_name)
