-- The documents of a rebuilt violation index, without their ids.
SELECT event_date, driver_id, truck_id, event_type, total_hours, total_miles,
       count(*) AS event_count
FROM $distinct_events
JOIN $lifetime_totals USING (driver_id)
WHERE unsafe AND event_ts IS NOT NULL
GROUP BY ALL
