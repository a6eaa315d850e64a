WITH RECURSIVE reports AS (
    SELECT floor(latitude * 256)::INTEGER AS y, floor(longitude * 256)::INTEGER AS x,
           miles = 0 AS idle, truck_id
    FROM $distinct_events
    WHERE located AND miles IS NOT NULL
), stops AS (
    SELECT y, x FROM reports GROUP BY y, x
    HAVING count(*) FILTER (idle) >= 3 AND count(*) FILTER (idle) > count(*) FILTER (NOT idle)
), reach (site_y, site_x, y, x) AS (
    SELECT y, x, y, x FROM stops
    UNION
    SELECT site_y, site_x, stops.y, stops.x
    FROM reach
    JOIN stops ON abs(stops.y - reach.y) <= 1 AND abs(stops.x - reach.x) <= 1
), sites AS (
    SELECT * FROM reach QUALIFY row_number() OVER (PARTITION BY y, x ORDER BY site_y, site_x) = 1
)
SELECT site_y, site_x,
       count(DISTINCT (y, x)) AS cell_count,
       count(*) AS idle_count,
       count(DISTINCT truck_id) AS truck_count
FROM sites
JOIN reports USING (y, x)
WHERE idle
GROUP BY site_y, site_x
