SELECT process_name, max(created_at) AS last_run_at,
       max(created_at) FILTER (WHERE status IN ('성공', 'success')) AS last_success_at,
       max(created_at) FILTER (WHERE status IN ('실패', 'error')) AS last_failure_at,
       arg_max(status, (created_at IS NOT NULL, created_at, id)) AS last_status
FROM run_history GROUP BY process_name
