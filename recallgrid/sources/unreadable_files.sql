SELECT file_id, source_name, uri, landed_at FROM landed_file
WHERE file_id NOT IN (SELECT file_id FROM sheet_cell WHERE sheet_no = 1)
