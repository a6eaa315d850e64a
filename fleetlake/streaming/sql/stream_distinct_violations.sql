SELECT DISTINCT driver_id, truck_id, event_type, route_name, event_ts
FROM $valid_messages
WHERE unsafe
