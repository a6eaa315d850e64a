WITH readings AS (
    SELECT * FROM (SELECT DISTINCT driver_id, truck_id, event_ts, event_type FROM truck_events)
    WHERE COLUMNS(*) IS NOT NULL
), steps AS (
    SELECT lag(event_type) OVER in_time AS from_type, event_type AS to_type
    FROM readings
    WINDOW in_time AS (PARTITION BY driver_id, truck_id ORDER BY event_ts, event_type)
    QUALIFY event_ts - lag(event_ts) OVER in_time <= INTERVAL 10 MINUTE
)
SELECT from_type, to_type,
       count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability
FROM steps
GROUP BY from_type, to_type
