SELECT id, process_name, status, error_message, created_at FROM run_history
ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 10
