WITH resume AS (
    SELECT query_id, topic, "partition",
           coalesce(arg_min(CASE WHEN NOT committed THEN start_offset END, CASE WHEN NOT committed THEN batch_id END),
                    arg_max(end_offset, batch_id)) AS resume_offset
    FROM stream_progress GROUP BY query_id, topic, "partition")
SELECT r.query_id, r.topic, r."partition", r.resume_offset,
       coalesce((SELECT max(t."offset") + 1 FROM topic_records t WHERE t.topic = r.topic AND t."partition" = r."partition"),
                r.resume_offset) AS next_offset,
       (SELECT count(*) FROM topic_records t WHERE t.topic = r.topic AND t."partition" = r."partition"
            AND t."offset" >= r.resume_offset) AS unread
FROM resume r
