WITH readings AS (
    SELECT * FROM (SELECT DISTINCT driver_id, truck_id, event_ts FROM truck_events)
    WHERE COLUMNS(*) IS NOT NULL
), marked AS (
    SELECT *, min(truck_id) OVER nearby <> max(truck_id) OVER nearby AS concurrent
    FROM readings
    WINDOW nearby AS (PARTITION BY driver_id ORDER BY event_ts
                      RANGE BETWEEN INTERVAL 2 MINUTE PRECEDING AND INTERVAL 2 MINUTE FOLLOWING)
)
SELECT driver_id,
       (event_ts AT TIME ZONE 'UTC')::DATE AS event_date,
       count(*) AS reading_count,
       count(*) FILTER (concurrent) AS concurrent_count,
       count(DISTINCT truck_id) FILTER (concurrent) AS truck_count
FROM marked
GROUP BY 1, 2
HAVING concurrent_count > 0
