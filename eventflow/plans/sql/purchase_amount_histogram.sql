WITH snap AS (
    SELECT f.table_path, r.event_id, r.user_id, r.event_type, r.product_id, r.amount,
           r.kafka_ts, r.event_ts, r.ingested_at, r.session_id
    FROM event_store r JOIN store_files f ON r.file_path = f.path
    WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL
),
p AS (SELECT table_path, amount FROM snap
      WHERE event_type = 'purchase' AND lower(CAST(amount AS VARCHAR)) NOT IN ('nan', 'inf', '-inf')),
b AS (SELECT table_path, min(amount) AS lo, max(amount) AS hi FROM p GROUP BY table_path),
binned AS (
    SELECT p.table_path, b.lo, b.hi,
           CASE WHEN b.hi = b.lo THEN 0
                ELSE least(CAST(floor((p.amount - b.lo) * 30 / (b.hi - b.lo)) AS INTEGER), 29) END AS bin
    FROM p JOIN b USING (table_path))
SELECT table_path, bin, lo + bin * (hi - lo) / 30 AS bin_start, lo + (bin + 1) * (hi - lo) / 30 AS bin_end,
       count(*) AS purchases
FROM binned GROUP BY table_path, bin, lo, hi
