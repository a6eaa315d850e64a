WITH stored AS (
    SELECT * FROM $distinct_events WHERE driver_id IS NOT NULL
), offered AS (
    SELECT * FROM $valid_messages
    WHERE event_ts IS NOT NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY driver_id, truck_id, event_ts)
), merged AS (
    SELECT event_date, miles, false AS inserted FROM stored
    UNION ALL
    SELECT (event_ts AT TIME ZONE 'UTC')::DATE, miles, true
    FROM offered ANTI JOIN stored USING (driver_id, truck_id, event_ts)
)
SELECT event_date,
       count(*) FILTER (NOT inserted) AS rows_before,
       count(*) FILTER (inserted) AS rows_inserted,
       count(*) AS rows_after,
       coalesce(sum(miles), 0)::BIGINT AS miles_after
FROM merged
GROUP BY event_date
