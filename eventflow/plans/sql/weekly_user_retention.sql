WITH active AS (
    SELECT DISTINCT f.table_path, r.user_id, date_trunc('week', r.event_ts)::DATE AS week
    FROM event_store r JOIN store_files f ON r.file_path = f.path
    WHERE f.added_version IS NOT NULL AND f.removed_version IS NULL
      AND r.event_ts IS NOT NULL AND r.user_id IS NOT NULL
),
users AS (SELECT table_path, user_id, min(week) AS cohort_week FROM active GROUP BY ALL),
cohorts AS (SELECT table_path, cohort_week, count(*) AS cohort_users FROM users GROUP BY ALL),
counts AS (
    SELECT table_path, cohort_week, week, count(*) AS active_users
    FROM active JOIN users USING (table_path, user_id) GROUP BY ALL
)
SELECT table_path, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_users,
       active_users, active_users / cohort_users AS retention
FROM counts JOIN cohorts USING (table_path, cohort_week)
