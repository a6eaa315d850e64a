WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM $valid_messages
    WHERE timely
)
SELECT window_start, route_name,
       count(*) AS message_count,
       count(*) FILTER (unsafe) AS violation_count,
       violation_count / message_count AS violation_rate
FROM windowed
GROUP BY window_start, route_name
HAVING violation_count > 0
