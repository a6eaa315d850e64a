SELECT driver_id, name, location, certified, truck_id, event_type, total_hours, total_miles,
       count(*) AS event_count,
       sum(miles)::BIGINT AS current_miles,
       trunc(sum(miles) / count(*))::BIGINT AS avg_driven
FROM $valid_messages
JOIN $lifetime_totals USING (driver_id)
LEFT JOIN drivers USING (driver_id)
WHERE unsafe
GROUP BY ALL
