SELECT f.path, f.table_path, f.size_bytes
FROM store_files f
LEFT JOIN store_commits c ON c.table_path = f.table_path AND c.version = f.removed_version
WHERE NOT (f.added_version IS NOT NULL AND f.removed_version IS NULL)
  AND ((f.removed_version IS NOT NULL AND c.commit_ts < TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 168 HOUR)
    OR (f.added_version IS NULL AND f.modification_time < TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 168 HOUR))
