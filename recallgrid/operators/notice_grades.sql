SELECT doc_no, doc_cycl, recall_code,
       CAST(CASE WHEN recall_code IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_hazard,
       CASE WHEN strpos(recall_code, '1') > 0 THEN '위험'
            WHEN strpos(recall_code, '2') > 0 THEN '주의'
            WHEN strpos(recall_code, '3') > 0 THEN '관심'
            ELSE '정상' END AS risk_grade
FROM (SELECT DISTINCT doc_no, doc_cycl, rtrvl_rsn_cd AS recall_code FROM notice) d
