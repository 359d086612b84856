SELECT created_on, rows_added, CAST(sum(rows_added) OVER (ORDER BY created_on) AS BIGINT) AS total_rows
FROM (SELECT CAST(created_at AS DATE) AS created_on, CAST(count(*) AS BIGINT) AS rows_added
      FROM training_example WHERE created_at IS NOT NULL GROUP BY 1) d
