WITH profiles AS (
    SELECT * FROM drivers
    QUALIFY row_number() OVER (
        PARTITION BY driver_id
        ORDER BY updated_at DESC NULLS LAST, certified DESC NULLS LAST,
                 wage_plan DESC NULLS LAST) = 1
)
SELECT certified, wage_plan,
       count(DISTINCT driver_id) AS driver_count,
       count(*) AS event_count,
       count(*) FILTER (unsafe) AS violation_count,
       violation_count / event_count AS violation_rate
FROM $distinct_events
LEFT JOIN profiles USING (driver_id)
WHERE driver_id IS NOT NULL
GROUP BY certified, wage_plan
