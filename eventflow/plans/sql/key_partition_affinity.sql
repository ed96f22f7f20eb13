SELECT topic, hex("key") AS key_hex, count(DISTINCT "partition") AS partitions, count(*) AS records
FROM topic_records WHERE "key" IS NOT NULL GROUP BY topic, "key" HAVING count(DISTINCT "partition") >= 2
