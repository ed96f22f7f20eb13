WITH snap AS (
    SELECT f.table_path, r.event_id, r.user_id, r.event_type, r.product_id, r.amount,
           r.kafka_ts, r.event_ts, r.ingested_at, r.session_id
    FROM event_store r JOIN store_files f ON r.file_path = f.path
    WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL
)
SELECT table_path, event_id, count(*) AS rows,
       count(DISTINCT (user_id, event_type, product_id, amount, kafka_ts, event_ts, session_id)) AS variants
FROM snap GROUP BY table_path, event_id HAVING count(*) >= 2
