WITH i AS (SELECT doc_no, doc_cycl, count(*) AS n FROM inspection GROUP BY 1, 2),
c AS (SELECT doc_no, doc_cycl, count(*) AS n FROM company GROUP BY 1, 2),
k AS (
  SELECT n.rpt_ymd, n.rtrvl_rsn_cd,
         greatest(coalesce(i.n, 0), 1) * greatest(coalesce(c.n, 0), 1) AS w
  FROM notice n
  LEFT JOIN i ON n.doc_no = i.doc_no AND n.doc_cycl = i.doc_cycl
  LEFT JOIN c ON n.doc_no = c.doc_no AND n.doc_cycl = c.doc_cycl
  WHERE n.prdct_nm IS NOT NULL AND n.prdct_type_nm IS NOT NULL AND n.plor_nm IS NOT NULL
), d AS (
  SELECT *, CASE WHEN regexp_full_match(rpt_ymd, '\d{4}-\d{2}-\d{2}') THEN try_strptime(rpt_ymd, '%Y-%m-%d')
                 WHEN regexp_full_match(rpt_ymd, '\d{8}') THEN try_strptime(rpt_ymd, '%Y%m%d')
                 WHEN regexp_full_match(rpt_ymd, '\d{4}\.\d{2}\.\d{2}') THEN try_strptime(rpt_ymd, '%Y.%m.%d')
                 WHEN regexp_full_match(rpt_ymd, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(rpt_ymd, '%Y-%m-%d %H:%M:%S')
            END AS ts
  FROM k
)
SELECT CAST(date_trunc('month', ts) AS DATE) AS report_month, CAST(count(*) AS BIGINT) AS notices,
       CAST(sum(w) AS BIGINT) AS analysis_rows,
       CAST(sum(CASE WHEN rtrvl_rsn_cd IS NOT NULL THEN w ELSE 0 END) AS BIGINT) AS hazard_rows,
       CAST(sum(CASE WHEN strpos(rtrvl_rsn_cd, '1') > 0 THEN w ELSE 0 END) AS BIGINT) AS danger_rows
FROM d GROUP BY 1
