SELECT event_date, driver_id, truck_id,
       CASE WHEN event_date < DATE '2024-03-11' THEN 'summary' ELSE 'detail' END AS tier,
       count(*) AS event_count,
       count(*) FILTER (event_type <> 'Perfect Driving') AS violation_count,
       count(*) FILTER (miles = 0) AS idle_count,
       coalesce(sum(miles) FILTER (miles > 0), 0)::BIGINT AS driven_miles
FROM $distinct_events
WHERE driver_id IS NOT NULL
GROUP BY ALL
