SELECT cells_per_degree,
       floor(latitude * cells_per_degree)::INTEGER AS cell_y,
       floor(longitude * cells_per_degree)::INTEGER AS cell_x,
       count(*) AS event_count,
       count(*) FILTER (unsafe) AS violation_count,
       count(DISTINCT driver_id) FILTER (unsafe) AS offender_count
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM $distinct_events WHERE located)
GROUP BY 1, 2, 3
HAVING violation_count > 0
