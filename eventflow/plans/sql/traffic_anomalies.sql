WITH messages AS (
  SELECT topic, date_trunc('hour', "timestamp") AS hour FROM topic_records
  UNION ALL
  SELECT topic, date_trunc('hour', "timestamp") FROM outbox_records
), counted AS (SELECT topic, hour, count(*) AS n FROM messages GROUP BY ALL),
hours AS (SELECT topic, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM counted GROUP BY topic),
filled AS (SELECT topic, hour, coalesce(n, 0) AS messages FROM hours LEFT JOIN counted USING (topic, hour)),
usual AS (
  SELECT *, (SELECT quantile_disc(g.messages, 0.5) FROM filled g WHERE g.topic = f.topic AND hour(g.hour) = hour(f.hour)) AS expected
  FROM filled f
)
SELECT topic, hour, messages, expected FROM usual
WHERE abs(messages - expected) > 5 * sqrt(greatest(expected, 1))
