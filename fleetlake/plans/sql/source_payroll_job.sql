WITH unpaid AS (
    SELECT week, count(*) AS entries, sum(hours_logged) AS hours, sum(miles_logged) AS miles
    FROM timesheet ANTI JOIN drivers USING (driver_id)
    GROUP BY week
)
SELECT week,
       count(pay) AS payroll_rows,
       count(DISTINCT driver_id) AS driver_count,
       coalesce(sum(pay) FILTER (certified = 'Y'), 0)::DECIMAL(22, 1) AS hourly_pay,
       coalesce(sum(pay) FILTER (certified IS DISTINCT FROM 'Y'), 0)::DECIMAL(22, 1) AS mileage_pay,
       coalesce(max(entries), 0) AS unpaid_rows,
       coalesce(max(hours), 0)::BIGINT AS unpaid_hours,
       coalesce(max(miles), 0)::BIGINT AS unpaid_miles
FROM (SELECT DISTINCT week FROM timesheet)
LEFT JOIN $weekly_payroll USING (week)
LEFT JOIN unpaid USING (week)
GROUP BY week
