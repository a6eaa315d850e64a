WITH breaches AS (
    SELECT *, week - row_number() OVER (PARTITION BY driver_id ORDER BY week) AS run
    FROM $weekly_totals
    WHERE logged_hours > 60
)
SELECT driver_id,
       min(week) AS first_week,
       max(week) AS last_week,
       max(logged_hours) AS peak_hours,
       sum(logged_hours - 60)::BIGINT AS excess_hours
FROM breaches
GROUP BY driver_id, run
