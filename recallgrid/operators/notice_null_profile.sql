SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(sum(CASE WHEN prdct_nm IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_prdct_nm,
       CAST(sum(CASE WHEN plor_nm IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_plor_nm,
       CAST(sum(CASE WHEN prdct_type_nm IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_prdct_type_nm
FROM notice
