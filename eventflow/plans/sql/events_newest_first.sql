WITH snap AS (
    SELECT f.table_path, r.event_id, r.user_id, r.event_type, r.product_id, r.amount,
           r.kafka_ts, r.event_ts, r.ingested_at, r.session_id
    FROM event_store r JOIN store_files f ON r.file_path = f.path
    WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL
)
SELECT table_path, CAST(row_number() OVER (PARTITION BY table_path ORDER BY event_ts DESC NULLS LAST, event_id DESC NULLS LAST, user_id DESC NULLS LAST,
                 event_type DESC NULLS LAST, product_id DESC NULLS LAST, amount DESC NULLS LAST,
                 ingested_at DESC NULLS LAST) AS INTEGER) AS rank,
       event_id, user_id, event_type, product_id, amount, event_ts, ingested_at
FROM snap
