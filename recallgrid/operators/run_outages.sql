WITH runs AS (
  SELECT id, process_name, created_at, status IN ('성공', 'success') AS good,
         CASE WHEN contains(error_message, chr(10))
              THEN regexp_replace(split_part(error_message, chr(10), 1), '\r$', '') ELSE error_message END AS reason
  FROM run_history
  WHERE status IN ('성공', 'success', '실패', 'error') AND created_at IS NOT NULL
), series AS (
  SELECT *, count(*) FILTER (WHERE good) OVER (PARTITION BY process_name ORDER BY created_at, id
                                               ROWS UNBOUNDED PRECEDING) AS successes
  FROM runs
), outages AS (
  SELECT process_name, successes, arg_min(id, (created_at, id)) AS first_id, min(created_at) AS started_at,
         count(*) AS failed_runs, coalesce(list_sort(list(DISTINCT reason) FILTER (WHERE reason IS NOT NULL)), []) AS reasons
  FROM series WHERE NOT good GROUP BY process_name, successes
)
SELECT o.first_id, o.process_name, o.started_at, o.failed_runs, s.created_at AS recovered_at,
       CAST(floor(epoch_us(s.created_at) / 1000000.0 - epoch_us(o.started_at) / 1000000.0) AS BIGINT) AS downtime_seconds, o.reasons
FROM outages o LEFT JOIN series s
  ON s.good AND s.process_name IS NOT DISTINCT FROM o.process_name AND s.successes = o.successes + 1
