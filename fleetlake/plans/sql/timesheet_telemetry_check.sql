WITH reports AS (
    SELECT driver_id, week(event_date)::INTEGER AS week,
           sum(positive_miles)::BIGINT AS reported_miles
    FROM $distinct_events
    WHERE driver_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT driver_id, week, logged_miles, reported_miles,
       CASE WHEN logged_miles IS NULL THEN 'no_timesheet'
            WHEN reported_miles IS NULL THEN 'no_telemetry'
            WHEN reported_miles > logged_miles THEN 'under_logged'
            ELSE 'covered' END AS status
FROM $weekly_totals
FULL JOIN reports USING (driver_id, week)
