WITH violations AS (
    SELECT *, list_transform(
        [latitude, longitude],
        lambda degrees: regexp_replace(
            coalesce(TRY_CAST(degrees::VARCHAR AS DECIMAL(38, 24))::VARCHAR,
                     TRY_CAST(degrees::VARCHAR AS DECIMAL(38, 4))::VARCHAR),
            '(\.\d+?)0*\z', '\1')) AS texts
    FROM $valid_messages
    WHERE unsafe
)
SELECT DISTINCT driver_id, truck_id, event_type, longitude, latitude,
       array_to_string(texts, ',') AS geo_point, name AS driver_name, route_name, event_ts
FROM violations
JOIN drivers USING (driver_id)
