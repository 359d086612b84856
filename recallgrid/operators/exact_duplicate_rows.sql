SELECT 'notice' AS table_name, CAST((SELECT count(*) FROM notice) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM notice)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM notice) - (SELECT count(*) FROM (SELECT DISTINCT * FROM notice)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'inspection', CAST((SELECT count(*) FROM inspection) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM inspection)) AS BIGINT),
       CAST((SELECT count(*) FROM inspection) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inspection)) AS BIGINT)
UNION ALL
SELECT 'company', CAST((SELECT count(*) FROM company) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM company)) AS BIGINT),
       CAST((SELECT count(*) FROM company) - (SELECT count(*) FROM (SELECT DISTINCT * FROM company)) AS BIGINT)
