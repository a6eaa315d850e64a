WITH violations AS (
    SELECT DISTINCT driver_id, truck_id, event_type, event_ts
    FROM $distinct_events
    WHERE unsafe AND driver_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT violations.*, certified, wage_plan, updated_at AS profile_ts
FROM violations
ASOF LEFT JOIN $driver_states states
    ON violations.driver_id = states.driver_id AND event_ts >= updated_at
