WITH fixes AS (
    SELECT * FROM $distinct_events
    WHERE located AND truck_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY truck_id, event_ts ORDER BY latitude, longitude) = 1
), moves AS (
    SELECT truck_id, event_ts,
           lag(event_ts) OVER in_time AS previous_ts,
           2 * 3958.8 * asin(sqrt(least(1,
               sin(radians(latitude - lag(latitude) OVER in_time) / 2) ** 2
               + cos(radians(lag(latitude) OVER in_time)) * cos(radians(latitude))
                 * sin(radians(longitude - lag(longitude) OVER in_time) / 2) ** 2))) AS jump_miles
    FROM fixes
    WINDOW in_time AS (PARTITION BY truck_id ORDER BY event_ts)
)
SELECT *, jump_miles / ((epoch_us(event_ts) - epoch_us(previous_ts)) / 3600e6) AS implied_mph
FROM moves
WHERE jump_miles > 1 AND implied_mph > 120
