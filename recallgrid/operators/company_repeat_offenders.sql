SELECT replace(bzenty_brno, '-', '') AS reg_no,
       CAST(count(DISTINCT (doc_no, doc_cycl)) AS BIGINT) AS notices,
       CAST(count(*) AS BIGINT) AS rows,
       list_sort(list_distinct(list(bzenty_nm) FILTER (WHERE bzenty_nm IS NOT NULL))) AS names
FROM company WHERE doc_no IS NOT NULL AND bzenty_brno IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT (doc_no, doc_cycl)) >= 2
