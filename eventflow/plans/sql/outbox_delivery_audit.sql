WITH drafts AS (SELECT DISTINCT draft_id, source, created_at, body FROM event_drafts WHERE draft_id IS NOT NULL),
pairs AS (
    SELECT coalesce(d.draft_id, m.draft_id) AS draft_id, d.source, d.created_at, d.draft_id IS NOT NULL AS known,
           m.topic IS NOT NULL AS sent, m.timestamp AS ts, encode(d.body) IS DISTINCT FROM m.value AS differs
    FROM drafts d FULL JOIN outbox_records m ON d.draft_id = m.draft_id
),
found AS (
    SELECT draft_id, source, created_at, known, count(*) FILTER (WHERE sent) AS messages, min(ts) AS first_ts,
           coalesce(bool_or(differs) FILTER (WHERE sent), false) AS changed
    FROM pairs GROUP BY draft_id, source, created_at, known
)
SELECT draft_id, source, created_at,
       CASE WHEN NOT known THEN ['unknown'] ELSE list_filter([
           CASE WHEN changed THEN 'changed' END, CASE WHEN messages > 1 THEN 'resent' END,
           CASE WHEN messages = 0 THEN 'unsent' END], lambda p: p IS NOT NULL) END AS problems,
       messages, first_ts
FROM found
WHERE NOT known OR changed OR messages <> 1
