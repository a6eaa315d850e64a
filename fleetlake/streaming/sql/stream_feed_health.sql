SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
       count(*) AS message_count,
       count(*) FILTER (NOT is_valid) AS invalid_count,
       count(*) FILTER (is_valid AND event_ts IS NULL) AS untimed_count,
       count(*) FILTER (is_valid AND received_at - event_ts > INTERVAL 10 MINUTE) AS late_count,
       count(*) FILTER (is_valid AND received_at < event_ts) AS early_count
FROM $decoded_messages
GROUP BY 1
