WITH reports AS (
    SELECT * FROM $distinct_events WHERE unsafe AND located
), pairs AS (
    SELECT a.truck_id AS truck_a, a.event_ts AS ts_a, b.truck_id AS truck_b, b.event_ts AS ts_b,
           2 * 6371000 * asin(sqrt(least(1,
               sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS metres
    FROM reports a
    JOIN reports b
      ON b.event_ts BETWEEN a.event_ts - INTERVAL 120 SECOND AND a.event_ts + INTERVAL 120 SECOND
    WHERE a.truck_id::HUGEINT - b.truck_id < 0
)
SELECT truck_a, ts_a, truck_b, ts_b, round(min(metres))::INTEGER AS distance_m
FROM pairs
WHERE metres <= 200
GROUP BY ALL
