SELECT doc_no, doc_cycl, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT *, count(*) AS n FROM notice WHERE doc_no IS NOT NULL GROUP BY ALL) v
GROUP BY doc_no, doc_cycl HAVING count(*) >= 2
