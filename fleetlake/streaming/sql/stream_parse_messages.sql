SELECT message_id, driver_id, truck_id, event_type, longitude, latitude, route_name, event_ts, miles
FROM $valid_messages
