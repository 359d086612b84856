WITH k AS (
  SELECT doc_no, doc_cycl, count(*) AS notice_rows FROM notice
  WHERE prdct_nm IS NOT NULL AND prdct_type_nm IS NOT NULL AND plor_nm IS NOT NULL AND doc_no IS NOT NULL
  GROUP BY doc_no, doc_cycl
), i AS (
  SELECT doc_no, doc_cycl, count(*) AS n FROM inspection GROUP BY doc_no, doc_cycl
), c AS (
  SELECT doc_no, doc_cycl, count(*) AS n FROM company GROUP BY doc_no, doc_cycl
)
SELECT k.doc_no, k.doc_cycl, CAST(k.notice_rows AS BIGINT) AS notice_rows,
       CAST(coalesce(i.n, 0) AS BIGINT) AS inspections, CAST(coalesce(c.n, 0) AS BIGINT) AS companies,
       CAST(k.notice_rows * greatest(coalesce(i.n, 0), 1) * greatest(coalesce(c.n, 0), 1) AS BIGINT) AS analysis_rows
FROM k
LEFT JOIN i ON k.doc_no = i.doc_no AND k.doc_cycl = i.doc_cycl
LEFT JOIN c ON k.doc_no = c.doc_no AND k.doc_cycl = c.doc_cycl
