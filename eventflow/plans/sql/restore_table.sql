WITH states AS (
    SELECT table_path, path,
           coalesce(added_version <= 0 AND (removed_version IS NULL OR removed_version > 0), false) AS was_live,
           added_version IS NOT NULL AND removed_version IS NULL AS is_live
    FROM store_files
)
SELECT c.table_path, max(c.version) + 1 AS new_version,
       (SELECT count(*) FROM states s WHERE s.table_path = c.table_path AND was_live AND NOT is_live) AS files_restored,
       (SELECT count(*) FROM states s WHERE s.table_path = c.table_path AND is_live AND NOT was_live) AS files_removed,
       (SELECT count(*) FROM event_store r JOIN states s ON r.file_path = s.path WHERE s.table_path = c.table_path AND was_live) AS rows
FROM store_commits c
GROUP BY c.table_path
HAVING bool_or(c.version = 0)
