WITH violations AS (
    SELECT * FROM $valid_messages WHERE timely AND unsafe
)
SELECT DISTINCT truck_id,
       speeding.event_ts AS overspeed_ts,
       other.event_type AS follow_up_type,
       other.event_ts AS follow_up_ts
FROM violations speeding
JOIN violations other USING (truck_id)
WHERE speeding.event_type = 'Overspeed' AND other.event_type <> 'Overspeed'
  AND other.event_ts > speeding.event_ts
  AND other.event_ts - speeding.event_ts <= INTERVAL 10 MINUTE
