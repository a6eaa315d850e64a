SELECT truck_id, driver_id, longitude, latitude, route_name, event_ts, miles = 0 AS is_idle
FROM $valid_messages
WHERE event_ts IS NOT NULL
  AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC, message_id DESC) = 1
