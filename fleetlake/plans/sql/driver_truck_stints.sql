WITH readings AS (
    SELECT * FROM (SELECT DISTINCT truck_id, event_ts, driver_id FROM truck_events)
    WHERE COLUMNS(*) IS NOT NULL
), marked AS (
    SELECT *, lag(driver_id) OVER (PARTITION BY truck_id ORDER BY event_ts, driver_id) AS earlier
    FROM readings
), numbered AS (
    SELECT *, count(*) FILTER (earlier IS DISTINCT FROM driver_id)
                  OVER (PARTITION BY truck_id ORDER BY event_ts, driver_id) AS stint_no
    FROM marked
)
SELECT truck_id, stint_no, driver_id,
       min(event_ts) AS first_ts,
       max(event_ts) AS last_ts,
       count(*) AS reading_count,
       lag(driver_id) OVER (PARTITION BY truck_id ORDER BY stint_no) AS previous_driver_id
FROM numbered
GROUP BY truck_id, stint_no, driver_id
