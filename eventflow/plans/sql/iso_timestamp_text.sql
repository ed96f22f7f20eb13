SELECT DISTINCT event_ts,
       CASE WHEN microsecond(event_ts AT TIME ZONE 'UTC') % 1000000 = 0
            THEN strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END || '+00:00' AS iso_text
FROM event_store WHERE event_ts IS NOT NULL
