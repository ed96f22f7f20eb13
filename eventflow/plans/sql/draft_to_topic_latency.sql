WITH drafts AS (SELECT DISTINCT draft_id, source, created_at FROM event_drafts),
sent AS (SELECT draft_id, min("timestamp") AS sent_at FROM outbox_records GROUP BY draft_id),
delays AS (SELECT source, date_diff('microsecond', created_at, sent_at) / 1e6 AS delay FROM drafts JOIN sent USING (draft_id))
SELECT source, count(*) AS drafts, count(sent_at) AS published,
       (SELECT min(delay) FROM delays x WHERE x.source = d.source) AS min_s,
       (SELECT quantile_disc(delay, 0.5) FROM delays x WHERE x.source = d.source) AS median_s,
       (SELECT quantile_disc(delay, 0.95) FROM delays x WHERE x.source = d.source) AS p95_s,
       (SELECT max(delay) FROM delays x WHERE x.source = d.source) AS max_s
FROM drafts d LEFT JOIN sent USING (draft_id)
GROUP BY source
