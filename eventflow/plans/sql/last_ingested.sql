WITH snap AS (
    SELECT f.table_path, r.event_id, r.user_id, r.event_type, r.product_id, r.amount,
           r.kafka_ts, r.event_ts, r.ingested_at, r.session_id
    FROM event_store r JOIN store_files f ON r.file_path = f.path
    WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL
)
SELECT t.table_path, max(s.ingested_at) AS last_ingested
FROM (SELECT DISTINCT table_path FROM store_files) t LEFT JOIN snap s ON s.table_path = t.table_path GROUP BY t.table_path
