WITH marked AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY truck_id ORDER BY event_ts)
                  > INTERVAL 30 MINUTE AS after_pause
    FROM $distinct_events
    WHERE truck_id IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY truck_id ORDER BY event_ts) AS trip
    FROM marked
)
SELECT truck_id,
       min(event_ts) AS trip_start,
       max(event_ts) AS trip_end,
       count(*) AS event_count,
       count(*) FILTER (miles = 0) AS idle_count,
       count(*) FILTER (unsafe) AS violation_count,
       sum(positive_miles)::BIGINT AS trip_miles,
       count(DISTINCT driver_id) AS driver_count
FROM numbered
GROUP BY truck_id, trip
