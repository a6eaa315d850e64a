WITH contacts AS (
    SELECT truck_id,
           received_at AS last_heard,
           lead(received_at) OVER (PARTITION BY truck_id ORDER BY received_at) AS resumed_at,
           bool_or(miles > 0) AS moving
    FROM $valid_messages
    GROUP BY truck_id, received_at
)
SELECT truck_id, last_heard, resumed_at
FROM contacts
WHERE moving
  AND coalesce(resumed_at, (SELECT max(received_at) FROM event_messages)) - last_heard
      > INTERVAL 30 MINUTE
