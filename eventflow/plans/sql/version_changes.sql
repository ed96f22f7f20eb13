WITH pf AS (SELECT file_path, count(*) AS n FROM event_store GROUP BY file_path),
files AS (SELECT f.*, coalesce(pf.n, 0) AS n FROM store_files f LEFT JOIN pf ON pf.file_path = f.path)
SELECT c.table_path, c.version, c.operation,
       (SELECT count(*) FROM files a WHERE a.table_path = c.table_path AND a.added_version = c.version) AS files_added,
       (SELECT coalesce(sum(size_bytes), 0) FROM files a WHERE a.table_path = c.table_path AND a.added_version = c.version)::BIGINT AS bytes_added,
       (SELECT count(*) FROM files a WHERE a.table_path = c.table_path AND a.removed_version = c.version) AS files_removed,
       (SELECT coalesce(sum(size_bytes), 0) FROM files a WHERE a.table_path = c.table_path AND a.removed_version = c.version)::BIGINT AS bytes_removed,
       (SELECT coalesce(sum(n), 0) FROM files a WHERE a.table_path = c.table_path AND a.added_version = c.version)::BIGINT AS rows_added
FROM store_commits c
