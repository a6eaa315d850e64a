SELECT grouping(event_date, route_name, event_type)::INTEGER AS level,
       event_date, route_name, event_type,
       count(*) AS violation_count,
       count(DISTINCT driver_id) AS driver_count,
       count(DISTINCT truck_id) AS truck_count
FROM $distinct_events
WHERE unsafe
GROUP BY CUBE (event_date, route_name, event_type)
HAVING count(*) > 0
