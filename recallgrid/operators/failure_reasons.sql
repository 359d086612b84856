SELECT process_name,
       CASE WHEN strpos(error_message, chr(10)) > 0
            THEN regexp_replace(split_part(error_message, chr(10), 1), chr(13) || '$', '')
            ELSE error_message END AS reason,
       CAST(count(*) AS BIGINT) AS failures, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM run_history WHERE status IN ('실패', 'error') GROUP BY 1, 2
