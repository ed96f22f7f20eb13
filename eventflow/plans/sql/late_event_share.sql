WITH snap AS (
    SELECT f.table_path, r.kafka_ts, r.event_ts
    FROM event_store r JOIN store_files f ON r.file_path = f.path
    WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL
)
SELECT table_path, CAST(kafka_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(kafka_ts) - epoch_us(event_ts) > 3600000000) AS late_events,
       count(*) FILTER (WHERE epoch_us(kafka_ts) - epoch_us(event_ts) > 3600000000) / count(*) AS late_share,
       count(*) FILTER (WHERE event_ts IS NULL) AS no_event_time,
       max(epoch_us(kafka_ts) - epoch_us(event_ts)) / 3.6e9 AS max_lateness_h
FROM snap GROUP BY table_path, CAST(kafka_ts AT TIME ZONE 'UTC' AS DATE)
