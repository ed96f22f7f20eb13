SELECT topic, "partition", date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour,
       count(*) AS messages,
       coalesce(sum(octet_length("value")), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (WHERE "value" IS NULL) AS tombstones,
       count(DISTINCT "key") AS distinct_keys
FROM topic_records
GROUP BY topic, "partition", date_trunc('hour', "timestamp" AT TIME ZONE 'UTC')
