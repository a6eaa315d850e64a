WITH framed AS (
    SELECT *, lag(miles::BIGINT) OVER in_time - lead(miles) OVER in_time AS fall
    FROM $distinct_events
    WHERE driver_id IS NOT NULL
    WINDOW in_time AS (
        PARTITION BY driver_id
        ORDER BY event_ts NULLS FIRST, truck_id NULLS FIRST, miles NULLS FIRST)
)
SELECT driver_id, truck_id, miles,
       if(fall > 0, 'speed decreased to ', 'vehicle is in steady speed of ') || fall
           AS speed_decrease,
       if(fall < 0, 'speed increased to ' || abs(fall), 'vehicle is in steady speed of ' || fall)
           AS speed_increase,
       if(miles = 0, 'vehicle is in idle state', NULL) AS idle_speed
FROM framed
