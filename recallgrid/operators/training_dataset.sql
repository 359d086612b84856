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
SELECT json_object('제품명', product_name, '제조국', country, '제품유형', product_type,
                   '제조일자', manufactured_on, '유통기한', shelf_life, '검사결과', inspection_result,
                   '업체유형', company_type, '위험도등급', risk_grade) AS input_data,
       CASE rule
         WHEN 1 THEN CASE WHEN recall_action IS NULL OR recall_action = '' THEN '검사결과 부적합' ELSE recall_action END
         WHEN 2 THEN '미생물 오염(' || inspection_item || ') 기준치 초과로 인한 회수'
         WHEN 3 THEN '중금속(' || inspection_item || ') 기준치 초과로 인한 회수'
         WHEN 4 THEN '합성보존료(' || regexp_replace(split_part(inspection_result, '검출', 1),
                     '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') || ') 검출로 인한 회수'
         WHEN 5 THEN '합성보존료 기준치 초과로 인한 회수'
         WHEN 6 THEN '이물질 혼입으로 인한 회수'
         ELSE inspection_item || ' 기준 부적합으로 인한 회수' END AS output_text
FROM (SELECT *, CASE WHEN inspection_item IS NULL OR inspection_item = '' OR inspection_result IS NULL OR inspection_result = '' THEN 1
       WHEN strpos(inspection_item, '대장균') > 0 OR strpos(inspection_item, '황색포도상구균') > 0
            OR strpos(inspection_item, '세균') > 0 OR strpos(inspection_item, '리스테리아') > 0 THEN 2
       WHEN strpos(inspection_item, '중금속') > 0 OR strpos(inspection_item, '납') > 0
            OR strpos(inspection_item, '카드뮴') > 0 THEN 3
       WHEN (strpos(inspection_item, '보존료') > 0 OR strpos(inspection_item, '합성') > 0)
            AND strpos(inspection_result, '검출') > 0 THEN 4
       WHEN strpos(inspection_item, '보존료') > 0 OR strpos(inspection_item, '합성') > 0 THEN 5
       WHEN strpos(inspection_item, '이물') > 0 THEN 6
       ELSE 7 END AS rule FROM cand) r
