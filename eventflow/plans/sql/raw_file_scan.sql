SELECT f.table_path, r.event_id, r.user_id, r.event_type, r.product_id, r.amount,
       r.kafka_ts, r.event_ts, r.ingested_at, r.session_id
FROM event_store r JOIN store_files f ON r.file_path = f.path
