WITH planned AS (
    SELECT query_id, batch_id, sum(end_offset - start_offset) AS planned, bool_and(committed) AS committed
    FROM stream_progress GROUP BY query_id, batch_id),
matched AS (
    SELECT p.query_id, p.batch_id, count(t."offset") AS records, min(t."timestamp") AS first_ts, max(t."timestamp") AS last_ts
    FROM stream_progress p JOIN topic_records t
      ON t.topic = p.topic AND t."partition" = p."partition" AND t."offset" >= p.start_offset AND t."offset" < p.end_offset
    GROUP BY p.query_id, p.batch_id)
SELECT p.query_id, p.batch_id, p.planned, coalesce(m.records, 0) AS records, p.committed, m.first_ts, m.last_ts
FROM planned p LEFT JOIN matched m USING (query_id, batch_id)
