SELECT CAST(created_at AS DATE) AS run_date, process_name, CAST(count(*) AS BIGINT) AS runs,
       CAST(sum(CASE WHEN status IN ('성공', 'success') THEN 1 ELSE 0 END) AS BIGINT) AS successes,
       CAST(sum(CASE WHEN status IN ('실패', 'error') THEN 1 ELSE 0 END) AS BIGINT) AS failures
FROM run_history WHERE created_at IS NOT NULL GROUP BY 1, 2
