SELECT source_name, file_id, uri, snapshot_at, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY snapshot_at DESC NULLS LAST, file_id DESC) AS rn
  FROM landed_file WHERE file_id IN (SELECT file_id FROM sheet_cell WHERE sheet_no = 1)
) r WHERE rn = 1
