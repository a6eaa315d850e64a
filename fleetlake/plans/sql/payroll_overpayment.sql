WITH paid AS (
    SELECT driver_id, week, sum(pay)::DECIMAL(22, 1) AS paid FROM $weekly_payroll GROUP BY ALL
), profiles AS (
    SELECT * FROM drivers
    QUALIFY row_number() OVER (
        PARTITION BY driver_id ORDER BY updated_at DESC NULLS LAST, certified DESC NULLS LAST) = 1
), due AS (
    SELECT driver_id, week,
           if(certified = 'Y', logged_hours * 25, logged_miles * 0.5)::DECIMAL(22, 1) AS due
    FROM $weekly_totals
    JOIN profiles USING (driver_id)
)
SELECT *, (paid - due)::DECIMAL(22, 1) AS overpaid
FROM paid
JOIN due USING (driver_id, week)
WHERE paid <> due
