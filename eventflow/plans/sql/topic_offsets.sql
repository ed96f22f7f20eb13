SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS next_offset,
       count(*) AS records, max("offset") + 1 - min("offset") - count(*) AS gaps,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_records GROUP BY topic, "partition"
