WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY reason, driver_id, truck_id, event_type, longitude, latitude, route_name,
                     event_ts, miles
        ORDER BY line_id) AS copy
    FROM $judged_event_lines
)
SELECT line_id, file_name, line, coalesce(reason, 'duplicate') AS reason
FROM numbered
WHERE numbered.reason IS NOT NULL OR copy > 1
