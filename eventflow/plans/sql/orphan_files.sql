WITH pf AS (SELECT file_path, count(*) AS n FROM event_store GROUP BY file_path)
SELECT f.path, f.table_path, f.size_bytes, f.modification_time, coalesce(pf.n, 0) AS rows
FROM store_files f LEFT JOIN pf ON pf.file_path = f.path WHERE f.added_version IS NULL
