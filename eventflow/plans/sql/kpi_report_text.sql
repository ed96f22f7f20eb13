WITH snap AS (
    SELECT f.table_path, r.event_id, r.user_id, r.event_type, r.product_id, r.amount,
           r.kafka_ts, r.event_ts, r.ingested_at, r.session_id
    FROM event_store r JOIN store_files f ON r.file_path = f.path
    WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL
)
SELECT table_path,
       format('{:,}', count(*)) AS total_text,
       format('{:,}', count(DISTINCT user_id)) AS users_text,
       '$' || format('{:,.2f}', coalesce(sum(CASE WHEN event_type = 'purchase' AND lower(CAST(amount AS VARCHAR)) <> 'nan' THEN amount END), 0.0)) AS revenue_text,
       strftime(max(ingested_at) AT TIME ZONE 'UTC', '%H:%M:%S') AS last_text
FROM snap GROUP BY table_path
