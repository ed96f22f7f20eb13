SELECT f.table_path, r.event_id, r.user_id, r.event_type, r.product_id, r.amount,
       r.kafka_ts, r.event_ts, r.ingested_at, r.session_id, f.added_version AS version
FROM event_store r
JOIN store_files f ON r.file_path = f.path
JOIN store_commits c ON c.table_path = f.table_path AND c.version = f.added_version
WHERE f.added_version > 0
  AND f.added_version <= (SELECT max(version) FROM store_commits m WHERE m.table_path = f.table_path)
  AND c.operation <> 'OPTIMIZE'
