WITH readings AS (
    SELECT truck_id, event_ts, bool_and(miles = 0) AS idle
    FROM truck_events
    WHERE truck_id IS NOT NULL AND event_ts IS NOT NULL AND miles IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, NOT idle OR event_ts - lag(event_ts) OVER (PARTITION BY truck_id ORDER BY event_ts)
                              > INTERVAL 30 MINUTE AS interrupts
    FROM readings
), numbered AS (
    SELECT *, count(*) FILTER (interrupts) OVER (PARTITION BY truck_id ORDER BY event_ts) AS spell
    FROM marked
)
SELECT truck_id,
       min(event_ts) AS idle_start,
       max(event_ts) AS idle_end,
       (epoch_us(idle_end) - epoch_us(idle_start)) // 1000000 AS idle_seconds,
       count(*) AS reading_count
FROM numbered
WHERE idle
GROUP BY truck_id, spell
HAVING idle_seconds >= 300
