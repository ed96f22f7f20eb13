WITH snapshot AS (
  SELECT f.table_path, r.* FROM event_store r JOIN store_files f ON r.file_path = f.path
  WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL AND event_ts IS NOT NULL AND product_id IS NOT NULL
)
SELECT table_path, user_id, product_id, count(*) AS additions, min(event_ts) AS first_added, max(event_ts) AS last_added
FROM snapshot a
WHERE event_type = 'add_to_cart' AND NOT EXISTS (
  SELECT 1 FROM snapshot p
  WHERE p.event_type = 'purchase' AND p.table_path = a.table_path AND p.user_id = a.user_id
    AND p.product_id = a.product_id AND p.event_ts >= a.event_ts)
GROUP BY ALL
