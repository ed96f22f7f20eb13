SELECT f.table_path, r.event_id, r.user_id, r.event_type, r.product_id, r.amount,
       r.kafka_ts, r.event_ts, r.ingested_at, r.session_id
FROM event_store r JOIN store_files f ON r.file_path = f.path
WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL
QUALIFY row_number() OVER (
    PARTITION BY f.table_path, r.event_id, r.user_id, r.event_type, r.product_id, r.amount, r.event_ts
    ORDER BY r.kafka_ts, r.ingested_at, r.session_id NULLS LAST) = 1
