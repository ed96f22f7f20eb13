WITH snapshot AS (
  SELECT f.table_path, r.* FROM event_store r JOIN store_files f ON r.file_path = f.path
  WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL
), purchases AS (SELECT row_number() OVER () AS id, * FROM snapshot WHERE event_type = 'purchase'),
touches AS (
  SELECT *, CASE event_type WHEN 'add_to_cart' THEN 3 WHEN 'click' THEN 2 ELSE 1 END AS strength
  FROM snapshot WHERE event_type IN ('view', 'click', 'add_to_cart')
)
SELECT p.table_path, p.event_id, p.user_id, p.product_id, p.amount, p.event_ts, count(t.event_ts) AS touches,
  min(t.event_ts) AS first_touch_ts, max(t.event_ts) AS last_touch_ts, arg_max(t.event_type, (t.event_ts, t.strength)) AS last_touch_type
FROM purchases p LEFT JOIN touches t
  ON t.table_path = p.table_path AND t.user_id = p.user_id AND t.product_id = p.product_id AND t.event_ts <= p.event_ts
GROUP BY p.id, p.table_path, p.event_id, p.user_id, p.product_id, p.amount, p.event_ts
