WITH pf AS (SELECT file_path, count(*) AS n FROM event_store GROUP BY file_path),
files AS (SELECT f.*, coalesce(pf.n, 0) AS n FROM store_files f LEFT JOIN pf ON pf.file_path = f.path),
ranked AS (SELECT c.*, row_number() OVER (PARTITION BY table_path ORDER BY version DESC) AS rk FROM store_commits c)
SELECT c.table_path, c.version, c.commit_ts, c.operation, c.operation_parameters,
       (SELECT count(*) FROM files a WHERE a.table_path = c.table_path AND a.added_version = c.version) AS files_added,
       (SELECT count(*) FROM files a WHERE a.table_path = c.table_path AND a.removed_version = c.version) AS files_removed,
       (SELECT coalesce(sum(n), 0) FROM files a WHERE a.table_path = c.table_path AND a.added_version = c.version)::BIGINT AS rows_added
FROM ranked c WHERE rk <= 10
ORDER BY c.version DESC, c.table_path
