WITH as_of_rows AS (
    SELECT f.table_path, r.event_id, r.user_id, r.event_type, r.product_id, r.amount,
           r.kafka_ts, r.event_ts, r.ingested_at, r.session_id
    FROM event_store r JOIN store_files f ON r.file_path = f.path
    WHERE f.added_version <= 0 AND (f.removed_version IS NULL OR f.removed_version > 0)
      AND f.table_path IN (SELECT table_path FROM store_commits GROUP BY table_path HAVING max(version) >= 0)
)
SELECT * FROM as_of_rows
