SELECT driver_id,
       count(*) AS message_count,
       count(*) FILTER (unsafe) AS violation_count,
       count(DISTINCT truck_id) AS truck_count,
       sum(greatest(miles, 0))::BIGINT AS driven_miles,
       max(event_ts) FILTER (unsafe) AS last_violation_ts
FROM $valid_messages
GROUP BY driver_id
