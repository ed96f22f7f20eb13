WITH snap AS (
    SELECT f.table_path, r.event_id, r.user_id, r.event_type, r.product_id, r.amount,
           r.kafka_ts, r.event_ts, r.ingested_at, r.session_id
    FROM event_store r JOIN store_files f ON r.file_path = f.path
    WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL
)
SELECT table_path, date_trunc('minute', event_ts AT TIME ZONE 'UTC') AS minute, event_type, count(*) AS events
FROM snap WHERE event_ts IS NOT NULL GROUP BY ALL
