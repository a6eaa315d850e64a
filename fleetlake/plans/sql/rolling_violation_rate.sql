SELECT DISTINCT driver_id, event_date,
       count(*) OVER this_week AS events_7d,
       count(*) FILTER (unsafe) OVER this_week AS violations_7d,
       avg(unsafe::INTEGER) OVER this_week AS rate_7d,
       avg(unsafe::INTEGER) OVER last_week AS previous_rate_7d
FROM $distinct_events
WHERE driver_id IS NOT NULL AND event_ts IS NOT NULL
WINDOW this_week AS (PARTITION BY driver_id ORDER BY event_date
                     RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
       last_week AS (PARTITION BY driver_id ORDER BY event_date
                     RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
