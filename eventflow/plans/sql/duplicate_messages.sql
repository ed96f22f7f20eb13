SELECT topic, CASE WHEN "key" IS NULL THEN NULL ELSE hex("key") END AS key_hex,
       CASE WHEN "value" IS NULL THEN NULL ELSE hex("value") END AS value_hex,
       count(*) AS copies, min("offset") AS first_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_records GROUP BY topic, "key", "value" HAVING count(*) >= 2
