WITH snap AS (
    SELECT f.table_path, r.*
    FROM event_store r JOIN store_files f ON r.file_path = f.path
    WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL
)
SELECT table_path, session_id, count(*) AS events, count(DISTINCT user_id) AS users,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(CASE WHEN event_type = 'purchase' AND lower(CAST(amount AS VARCHAR)) <> 'nan' THEN amount END), 0.0) AS revenue
FROM snap WHERE session_id IS NOT NULL
GROUP BY table_path, session_id
