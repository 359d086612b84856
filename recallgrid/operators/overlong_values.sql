SELECT * FROM (
SELECT 'notice' AS table_name, 'doc_no' AS column_name, CAST(sum(CASE WHEN length(doc_no) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(doc_no)) AS INTEGER) AS max_length FROM notice
UNION ALL
SELECT 'notice' AS table_name, 'prdct_nm' AS column_name, CAST(sum(CASE WHEN length(prdct_nm) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(prdct_nm)) AS INTEGER) AS max_length FROM notice
UNION ALL
SELECT 'notice' AS table_name, 'prdct_type_nm' AS column_name, CAST(sum(CASE WHEN length(prdct_type_nm) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(prdct_type_nm)) AS INTEGER) AS max_length FROM notice
UNION ALL
SELECT 'notice' AS table_name, 'plor_nm' AS column_name, CAST(sum(CASE WHEN length(plor_nm) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(plor_nm)) AS INTEGER) AS max_length FROM notice
UNION ALL
SELECT 'notice' AS table_name, 'mnftr_ymd' AS column_name, CAST(sum(CASE WHEN length(mnftr_ymd) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(mnftr_ymd)) AS INTEGER) AS max_length FROM notice
UNION ALL
SELECT 'notice' AS table_name, 'rtl_term_cn' AS column_name, CAST(sum(CASE WHEN length(rtl_term_cn) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(rtl_term_cn)) AS INTEGER) AS max_length FROM notice
UNION ALL
SELECT 'notice' AS table_name, 'safe_cert_no' AS column_name, CAST(sum(CASE WHEN length(safe_cert_no) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(safe_cert_no)) AS INTEGER) AS max_length FROM notice
UNION ALL
SELECT 'notice' AS table_name, 'prdct_prmsn_no' AS column_name, CAST(sum(CASE WHEN length(prdct_prmsn_no) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(prdct_prmsn_no)) AS INTEGER) AS max_length FROM notice
UNION ALL
SELECT 'notice' AS table_name, 'rtrvl_rsn_nm' AS column_name, CAST(sum(CASE WHEN length(rtrvl_rsn_nm) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(rtrvl_rsn_nm)) AS INTEGER) AS max_length FROM notice
UNION ALL
SELECT 'notice' AS table_name, 'rtrvl_rsn_cd' AS column_name, CAST(sum(CASE WHEN length(rtrvl_rsn_cd) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(rtrvl_rsn_cd)) AS INTEGER) AS max_length FROM notice
UNION ALL
SELECT 'notice' AS table_name, 'rpt_ymd' AS column_name, CAST(sum(CASE WHEN length(rpt_ymd) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(rpt_ymd)) AS INTEGER) AS max_length FROM notice
UNION ALL
SELECT 'notice' AS table_name, 'ntfctn_dt' AS column_name, CAST(sum(CASE WHEN length(ntfctn_dt) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(ntfctn_dt)) AS INTEGER) AS max_length FROM notice
UNION ALL
SELECT 'notice' AS table_name, 'cmd_bgng_dd_cn' AS column_name, CAST(sum(CASE WHEN length(cmd_bgng_dd_cn) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(cmd_bgng_dd_cn)) AS INTEGER) AS max_length FROM notice
UNION ALL
SELECT 'inspection' AS table_name, 'doc_no' AS column_name, CAST(sum(CASE WHEN length(doc_no) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(doc_no)) AS INTEGER) AS max_length FROM inspection
UNION ALL
SELECT 'inspection' AS table_name, 'icpt_insp_artcl_cn' AS column_name, CAST(sum(CASE WHEN length(icpt_insp_artcl_cn) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(icpt_insp_artcl_cn)) AS INTEGER) AS max_length FROM inspection
UNION ALL
SELECT 'inspection' AS table_name, 'icpt_insp_spcfct_cn' AS column_name, CAST(sum(CASE WHEN length(icpt_insp_spcfct_cn) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(icpt_insp_spcfct_cn)) AS INTEGER) AS max_length FROM inspection
UNION ALL
SELECT 'inspection' AS table_name, 'icpt_insp_rslt_cn' AS column_name, CAST(sum(CASE WHEN length(icpt_insp_rslt_cn) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(icpt_insp_rslt_cn)) AS INTEGER) AS max_length FROM inspection
UNION ALL
SELECT 'company' AS table_name, 'doc_no' AS column_name, CAST(sum(CASE WHEN length(doc_no) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(doc_no)) AS INTEGER) AS max_length FROM company
UNION ALL
SELECT 'company' AS table_name, 'bzenty_type_nm' AS column_name, CAST(sum(CASE WHEN length(bzenty_type_nm) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(bzenty_type_nm)) AS INTEGER) AS max_length FROM company
UNION ALL
SELECT 'company' AS table_name, 'bzenty_nm' AS column_name, CAST(sum(CASE WHEN length(bzenty_nm) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(bzenty_nm)) AS INTEGER) AS max_length FROM company
UNION ALL
SELECT 'company' AS table_name, 'bzenty_brno' AS column_name, CAST(sum(CASE WHEN length(bzenty_brno) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(bzenty_brno)) AS INTEGER) AS max_length FROM company
UNION ALL
SELECT 'company' AS table_name, 'bzenty_addr' AS column_name, CAST(sum(CASE WHEN length(bzenty_addr) > 255 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit, CAST(max(length(bzenty_addr)) AS INTEGER) AS max_length FROM company
) x WHERE over_limit > 0
