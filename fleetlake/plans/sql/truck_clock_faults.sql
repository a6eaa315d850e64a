WITH timed AS (
    SELECT *, event_ts > received_at AS ahead, received_at - event_ts > INTERVAL 365 DAY AS reset
    FROM $valid_messages
    WHERE event_ts IS NOT NULL
)
SELECT truck_id,
       count(*) AS message_count,
       count(*) FILTER (ahead) AS ahead_count,
       max((epoch_us(event_ts) - epoch_us(received_at)) // 1000000) FILTER (ahead) AS lead_seconds,
       count(*) FILTER (reset) AS reset_count,
       max(received_at) FILTER (ahead OR reset) AS last_fault_at
FROM timed
GROUP BY truck_id
HAVING ahead_count + reset_count > 0
