SELECT route_name, product,
       sum(miles)::BIGINT AS total_miles,
       sum(if(mpg > 0, miles / mpg, 0)) AS gallons,
       sum(if(mpg > 0 AND mpg < 30, miles, 0))::BIGINT AS high_cost_miles,
       sum(if(mpg > 0, 0, miles))::BIGINT AS unrated_miles
FROM $distinct_events
LEFT JOIN $truck_records USING (truck_id)
WHERE miles > 0
GROUP BY route_name, product
