WITH totals AS (SELECT topic, count(*) AS total FROM topic_records GROUP BY topic),
per_key AS (SELECT topic, hex("key") AS key_hex, count(*) AS records FROM topic_records
            WHERE "key" IS NOT NULL GROUP BY topic, "key"),
ranked AS (SELECT p.*, CAST(row_number() OVER (PARTITION BY topic ORDER BY records DESC, key_hex ASC) AS INTEGER) AS rank
           FROM per_key p)
SELECT r.topic, r.rank, r.key_hex, r.records, r.records / t.total AS share
FROM ranked r JOIN totals t USING (topic) WHERE r.rank <= 10
