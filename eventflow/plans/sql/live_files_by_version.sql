SELECT c.table_path, c.version,
       count(f.path) AS live_files, coalesce(sum(f.size_bytes), 0)::BIGINT AS live_bytes
FROM store_commits c
LEFT JOIN store_files f ON f.table_path = c.table_path AND f.added_version <= c.version
     AND (f.removed_version IS NULL OR f.removed_version > c.version)
GROUP BY c.table_path, c.version
