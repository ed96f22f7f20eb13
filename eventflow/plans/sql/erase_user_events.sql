WITH live AS (
    SELECT f.table_path, f.path, r.user_id
    FROM event_store r JOIN store_files f ON r.file_path = f.path
    WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL
),
counts AS (
    SELECT table_path, count(*) FILTER (WHERE user_id = 7) AS erased,
           count(DISTINCT path) FILTER (WHERE user_id = 7) AS files,
           count(*) AS total
    FROM live GROUP BY table_path
)
SELECT t.table_path,
       CASE WHEN erased > 0 THEN (SELECT max(version) + 1 FROM store_commits c WHERE c.table_path = t.table_path) END AS new_version,
       coalesce(erased, 0) AS erased_rows, coalesce(files, 0) AS files_rewritten, coalesce(total - erased, 0) AS rows_left
FROM (SELECT DISTINCT table_path FROM store_files) t LEFT JOIN counts USING (table_path)
