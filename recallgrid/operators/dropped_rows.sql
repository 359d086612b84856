WITH nk AS (
  SELECT doc_no, doc_cycl,
         bool_or(prdct_nm IS NOT NULL AND prdct_type_nm IS NOT NULL AND plor_nm IS NOT NULL) AS kept
  FROM notice WHERE doc_no IS NOT NULL AND doc_cycl IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT 'inspection' AS table_name, t.doc_no, t.doc_cycl, nk.kept FROM inspection t
  LEFT JOIN nk ON t.doc_no = nk.doc_no AND t.doc_cycl = nk.doc_cycl
  UNION ALL
  SELECT 'company', t.doc_no, t.doc_cycl, nk.kept FROM company t
  LEFT JOIN nk ON t.doc_no = nk.doc_no AND t.doc_cycl = nk.doc_cycl
), c AS (
  SELECT table_name, CASE WHEN doc_no IS NULL OR doc_cycl IS NULL THEN 'null_key'
                          WHEN kept IS NULL THEN 'no_notice'
                          WHEN NOT kept THEN 'notice_filtered' END AS reason
  FROM r
)
SELECT table_name, reason, CAST(count(*) AS BIGINT) AS row_count FROM c WHERE reason IS NOT NULL GROUP BY 1, 2
