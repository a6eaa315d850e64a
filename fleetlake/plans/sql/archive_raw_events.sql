SELECT driver_id, truck_id, event_type, longitude, latitude, route_name, event_ts, miles,
       strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt
FROM $typed_event_lines
WHERE trim(line, ' ') <> ''
