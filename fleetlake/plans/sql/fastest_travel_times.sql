WITH RECURSIVE points AS (
    SELECT DISTINCT truck_id, epoch_us(event_ts) AS micros,
           floor(latitude * 4)::INTEGER AS y, floor(longitude * 4)::INTEGER AS x
    FROM $distinct_events
    WHERE located AND truck_id IS NOT NULL AND event_ts IS NOT NULL
), marked AS (
    SELECT *, y <> lag(y) OVER in_time OR x <> lag(x) OVER in_time
              OR micros - lag(micros) OVER in_time > 600000000 AS enters
    FROM points
    WINDOW in_time AS (PARTITION BY truck_id ORDER BY micros, y, x)
), numbered AS (
    SELECT *, count(*) FILTER (enters) OVER (PARTITION BY truck_id ORDER BY micros, y, x) AS visit
    FROM marked
), visits AS MATERIALIZED (
    SELECT truck_id, visit, y, x, min(micros) AS arrived, max(micros) AS departed
    FROM numbered
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.y AS from_y, a.x AS from_x, b.y, b.x,
           (sum((b.arrived - a.arrived) // 1000000) // count(*))::BIGINT AS cost
    FROM visits a
    JOIN visits b ON b.truck_id = a.truck_id AND b.visit = a.visit + 1
    WHERE b.arrived - a.departed <= 600000000 AND greatest(abs(a.y - b.y), abs(a.x - b.x)) = 1
    GROUP BY ALL
), hub AS (
    SELECT y, x FROM visits GROUP BY y, x ORDER BY count(*) DESC, y, x LIMIT 1
), best (cell_y, cell_x, travel_seconds) USING KEY (cell_y, cell_x) AS (
    SELECT y, x, 0::BIGINT FROM hub
    UNION ALL
    SELECT y, x, min(best.travel_seconds + cost)
    FROM best
    JOIN links ON from_y = best.cell_y AND from_x = best.cell_x
    LEFT JOIN recurring.best known ON known.cell_y = y AND known.cell_x = x
    WHERE (best.travel_seconds + cost < known.travel_seconds) IS NOT FALSE
    GROUP BY y, x
)
SELECT * FROM best
