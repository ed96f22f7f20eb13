WITH snap AS (
    SELECT f.table_path, r.user_id, r.event_type
    FROM event_store r JOIN store_files f ON r.file_path = f.path
    WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL
),
per_user AS (
    SELECT table_path, user_id,
           bool_or(event_type = 'view') AS v, bool_or(event_type = 'click') AS c,
           bool_or(event_type = 'add_to_cart') AS a, bool_or(event_type = 'purchase') AS p
    FROM snap GROUP BY table_path, user_id
)
SELECT table_path, count(*) AS users,
       count(*) FILTER (WHERE v) AS viewers, count(*) FILTER (WHERE c) AS clickers,
       count(*) FILTER (WHERE a) AS cart_adders, count(*) FILTER (WHERE p) AS purchasers,
       count(*) FILTER (WHERE p AND a) AS purchasers_with_cart
FROM per_user GROUP BY table_path
