SELECT truck_id,
       count(trip_start) AS trip_count,
       coalesce(max(dates), 0) AS days_used,
       coalesce(sum((epoch_us(trip_end) - epoch_us(trip_start)) // 1000000), 0)::BIGINT
           AS trip_seconds,
       coalesce(sum(trip_miles), 0)::BIGINT AS trip_miles,
       sum(idle_count) / sum(event_count) AS idle_share,
       max(trip_end) AS last_seen
FROM $truck_records
LEFT JOIN $truck_trips USING (truck_id)
LEFT JOIN (
    SELECT truck_id, count(DISTINCT event_date) AS dates
    FROM $distinct_events WHERE event_date >= DATE '2001-01-01' GROUP BY truck_id
) USING (truck_id)
GROUP BY truck_id
