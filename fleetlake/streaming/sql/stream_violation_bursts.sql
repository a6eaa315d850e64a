WITH violations AS (
    SELECT DISTINCT driver_id, truck_id, event_type, event_ts
    FROM $valid_messages
    WHERE timely AND unsafe
)
SELECT DISTINCT driver_id, truck_id, event_ts AS alert_ts,
       count(*) OVER (PARTITION BY driver_id, truck_id ORDER BY event_ts
                      RANGE INTERVAL 10 MINUTE PRECEDING) AS violation_count
FROM violations
QUALIFY violation_count >= 3
