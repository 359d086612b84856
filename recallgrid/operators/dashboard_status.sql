SELECT id, process_name, status, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS shown_at,
       CASE WHEN status = '성공' THEN 'status-success' ELSE 'status-error' END AS status_class
FROM run_history ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 10
