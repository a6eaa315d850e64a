WITH unassigned AS (
    SELECT truck_id, event_ts, count(*) FILTER (unsafe) AS violation_count,
           sum(positive_miles)::BIGINT AS driven_miles
    FROM $distinct_events
    WHERE coalesce(driver_id, 1) = 1 AND truck_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY truck_id, event_ts
)
SELECT unassigned.truck_id, unassigned.event_ts, signed.driver_id AS proposed_driver_id,
       signed.event_ts AS signed_ts, violation_count, driven_miles
FROM unassigned
LEFT JOIN (FROM truck_events WHERE driver_id <> 1) signed
       ON signed.truck_id = unassigned.truck_id
      AND abs(epoch_us(signed.event_ts) - epoch_us(unassigned.event_ts)) <= 86400000000
QUALIFY row_number() OVER (
    PARTITION BY unassigned.truck_id, unassigned.event_ts
    ORDER BY abs(epoch_us(signed.event_ts) - epoch_us(unassigned.event_ts)),
             signed.event_ts, signed.driver_id) = 1
