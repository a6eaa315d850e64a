WITH events AS (
    SELECT * FROM $distinct_events WHERE driver_id IS NOT NULL
), scores AS (
    SELECT driver_id,
           count(*) AS event_count,
           count(*) FILTER (unsafe) AS violation_count,
           sum(positive_miles)::BIGINT AS driven_miles,
           1000 * violation_count / nullif(driven_miles, 0) AS per_1000_miles
    FROM events
    GROUP BY driver_id
), favourites AS (
    SELECT driver_id, event_type AS top_violation
    FROM events
    WHERE unsafe
    GROUP BY driver_id, event_type
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY count(*) DESC, event_type) = 1
)
SELECT *, CASE WHEN per_1000_miles IS NOT NULL
               THEN rank() OVER (ORDER BY per_1000_miles DESC NULLS LAST) END AS risk_rank
FROM scores
LEFT JOIN favourites USING (driver_id)
