SELECT content_sha256, CAST(count(*) AS BIGINT) AS deliveries, list_sort(list(file_id)) AS file_ids,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landed_file WHERE content_sha256 IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
