WITH snap AS (
    SELECT f.table_path, r.user_id, r.event_type, r.amount, r.event_ts
    FROM event_store r JOIN store_files f ON r.file_path = f.path
    WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL AND r.event_ts IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                     OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 1800000000
                   THEN 1 ELSE 0 END AS new_session
    FROM snap WINDOW w AS (PARTITION BY table_path, user_id ORDER BY event_ts)
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY table_path, user_id ORDER BY event_ts
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM marked
)
SELECT table_path, user_id, CAST(session AS INTEGER) AS session,
       min(event_ts) AS session_start, max(event_ts) AS session_end,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS duration_seconds,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(CASE WHEN event_type = 'purchase' AND lower(CAST(amount AS VARCHAR)) <> 'nan' THEN amount END), 0.0) AS revenue
FROM numbered GROUP BY table_path, user_id, session
