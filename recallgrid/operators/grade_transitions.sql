WITH g AS (
  SELECT doc_no, doc_cycl,
         min(CASE WHEN strpos(rtrvl_rsn_cd, '1') > 0 THEN 1
                  WHEN strpos(rtrvl_rsn_cd, '2') > 0 THEN 2
                  WHEN strpos(rtrvl_rsn_cd, '3') > 0 THEN 3
                  ELSE 4 END) AS r
  FROM notice WHERE doc_no IS NOT NULL AND doc_cycl IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT r, lag(r) OVER (PARTITION BY doc_no ORDER BY doc_cycl) AS prev FROM g
)
SELECT ['위험', '주의', '관심', '정상'][prev] AS from_grade, ['위험', '주의', '관심', '정상'][r] AS to_grade,
       CAST(count(*) AS BIGINT) AS pairs
FROM p WHERE prev IS NOT NULL GROUP BY 1, 2
