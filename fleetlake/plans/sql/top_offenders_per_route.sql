SELECT route_name,
       row_number() OVER (PARTITION BY route_name ORDER BY count(*) DESC, driver_id)::INTEGER
           AS place,
       driver_id,
       count(*) AS violation_count,
       count(*) / sum(count(*)) OVER (PARTITION BY route_name) AS route_share
FROM $distinct_events
WHERE unsafe AND driver_id IS NOT NULL AND route_name IS NOT NULL
GROUP BY route_name, driver_id
QUALIFY place <= 3
