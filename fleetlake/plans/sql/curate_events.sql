SELECT DISTINCT driver_id, truck_id, event_type, longitude, latitude, route_name, event_ts, miles
FROM $judged_event_lines
WHERE reason IS NULL
