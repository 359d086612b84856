SELECT id, process_name, status, created_at,
       CASE WHEN status = '성공' THEN 'status-success' ELSE 'status-error' END AS status_class
FROM run_history
