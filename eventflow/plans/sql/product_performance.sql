SELECT f.table_path, r.product_id,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase' AND NOT isnan(amount)), 0.0) AS revenue
FROM event_store r JOIN store_files f ON r.file_path = f.path
WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL
GROUP BY ALL
