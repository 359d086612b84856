SELECT rtrvl_rsn_cd AS recall_code, CAST(count(*) AS BIGINT) AS row_count FROM notice
WHERE rtrvl_rsn_cd IS NOT NULL AND rtrvl_rsn_cd NOT IN ('1', '2', '3') GROUP BY 1
