WITH a AS (
  SELECT n.doc_no, n.doc_cycl,
         n.prdct_nm AS product_name, n.prdct_type_nm AS product_type, n.plor_nm AS country,
         n.mnftr_ymd AS manufactured_on, n.rtl_term_cn AS shelf_life,
         n.safe_cert_no AS safety_cert_no, n.prdct_prmsn_no AS permit_no,
         n.rtrvl_rsn_nm AS recall_action, n.rtrvl_rsn_cd AS recall_code,
         n.rpt_ymd AS reported_on, n.ntfctn_dt AS notified_on, n.cmd_bgng_dd_cn AS recall_started_on,
         i.icpt_insp_artcl_cn AS inspection_item, i.icpt_insp_spcfct_cn AS inspection_spec,
         i.icpt_insp_rslt_cn AS inspection_result,
         c.bzenty_type_nm AS company_type, c.bzenty_nm AS company_name,
         c.bzenty_brno AS company_reg_no, c.bzenty_addr AS company_address,
         CAST(CASE WHEN n.rtrvl_rsn_cd IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_hazard,
         CASE WHEN strpos(n.rtrvl_rsn_cd, '1') > 0 THEN '위험'
              WHEN strpos(n.rtrvl_rsn_cd, '2') > 0 THEN '주의'
              WHEN strpos(n.rtrvl_rsn_cd, '3') > 0 THEN '관심'
              ELSE '정상' END AS risk_grade
  FROM notice n
  LEFT JOIN inspection i ON n.doc_no = i.doc_no AND n.doc_cycl = i.doc_cycl
  LEFT JOIN company c ON n.doc_no = c.doc_no AND n.doc_cycl = c.doc_cycl
  WHERE n.prdct_nm IS NOT NULL AND n.prdct_type_nm IS NOT NULL AND n.plor_nm IS NOT NULL
), cand AS (
  SELECT DISTINCT product_name, country, inspection_item, inspection_result, recall_action,
         risk_grade, product_type, manufactured_on, shelf_life, company_type
  FROM a
  WHERE inspection_result IS NOT NULL AND product_name IS NOT NULL AND country IS NOT NULL
)
SELECT * FROM cand
