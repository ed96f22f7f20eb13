WITH bought AS (
  SELECT DISTINCT f.table_path, r.user_id, r.product_id FROM event_store r JOIN store_files f ON r.file_path = f.path
  WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL AND event_type = 'purchase' AND product_id IS NOT NULL
), buyers AS (SELECT table_path, product_id, count(*) AS buyers FROM bought GROUP BY ALL),
shared AS (
  SELECT a.table_path, a.product_id, b.product_id AS other_product_id, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.table_path = b.table_path AND a.user_id = b.user_id AND a.product_id <> b.product_id
  GROUP BY ALL
)
SELECT s.table_path, s.product_id,
  row_number() OVER (PARTITION BY s.table_path, s.product_id ORDER BY shared_buyers DESC, o.buyers, other_product_id) AS rank,
  other_product_id, p.buyers, shared_buyers
FROM shared s
JOIN buyers p ON p.table_path = s.table_path AND p.product_id = s.product_id
JOIN buyers o ON o.table_path = s.table_path AND o.product_id = s.other_product_id
QUALIFY rank <= 10
