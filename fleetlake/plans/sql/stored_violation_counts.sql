SELECT driver_id, truck_id, event_type, total_hours, total_miles, count(*) AS event_count
FROM $distinct_events
JOIN $lifetime_totals USING (driver_id)
WHERE unsafe
GROUP BY ALL
