SELECT driver_id, name, certified, wage_plan, week,
       sum(hours_logged)::BIGINT AS hours_logged,
       sum(miles_logged)::BIGINT AS miles_logged,
       if(certified = 'Y', sum(hours_logged) * 25, sum(miles_logged) * 0.5)::DECIMAL(22, 1) AS pay
FROM timesheet
JOIN drivers USING (driver_id)
GROUP BY driver_id, name, certified, wage_plan, week
