WITH v AS (
  SELECT 'mnftr_ymd' AS column_name, mnftr_ymd AS t FROM notice
  UNION ALL SELECT 'rpt_ymd', rpt_ymd FROM notice
  UNION ALL SELECT 'ntfctn_dt', ntfctn_dt FROM notice
  UNION ALL SELECT 'cmd_bgng_dd_cn', cmd_bgng_dd_cn FROM notice
)
SELECT column_name,
       CASE WHEN t IS NULL THEN 'null'
            WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN 'yyyy-MM-dd'
            WHEN regexp_full_match(t, '\d{8}') THEN 'yyyyMMdd'
            WHEN regexp_full_match(t, '\d{4}\.\d{2}\.\d{2}') THEN 'yyyy.MM.dd'
            WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN 'yyyy-MM-dd HH:mm:ss'
            ELSE 'text' END AS date_format,
       CAST(count(*) AS BIGINT) AS row_count
FROM v GROUP BY 1, 2
