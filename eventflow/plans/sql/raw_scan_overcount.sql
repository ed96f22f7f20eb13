WITH pf AS (SELECT file_path, count(*) AS n FROM event_store GROUP BY file_path),
files AS (SELECT f.*, coalesce(pf.n, 0) AS n FROM store_files f LEFT JOIN pf ON pf.file_path = f.path)
SELECT table_path, sum(n)::BIGINT AS raw_rows,
       sum(CASE WHEN added_version IS NOT NULL AND removed_version IS NULL THEN n ELSE 0 END)::BIGINT AS snapshot_rows,
       sum(CASE WHEN removed_version IS NOT NULL THEN n ELSE 0 END)::BIGINT AS removed_rows,
       sum(CASE WHEN added_version IS NULL AND removed_version IS NULL THEN n ELSE 0 END)::BIGINT AS orphan_rows
FROM files GROUP BY table_path
