WITH days AS (
    SELECT (event_ts AT TIME ZONE 'UTC')::DATE AS event_date,
           count(*) AS row_count,
           count(*) - count(DISTINCT truck_events) AS repeated_rows,
           count(*) FILTER (driver_id IS NULL) AS no_driver,
           count(*) FILTER (truck_id IS NULL) AS no_truck,
           count(*) FILTER (coalesce(event_type, '') = '') AS no_type,
           count(*) FILTER ((isfinite(latitude + longitude)
                             AND abs(latitude) <= 90 AND abs(longitude) <= 180
                             AND NOT (latitude = 0 AND longitude = 0)) IS NOT TRUE) AS bad_position,
           count(*) FILTER (coalesce(miles, -1) < 0) AS bad_miles
    FROM truck_events
    GROUP BY 1
), conflicts AS (
    SELECT event_date
    FROM $distinct_events
    WHERE driver_id IS NOT NULL AND truck_id IS NOT NULL
    GROUP BY event_date, driver_id, truck_id, event_ts
    HAVING count(*) > 1
)
SELECT *, (SELECT count(*) FROM conflicts WHERE conflicts.event_date = days.event_date)
              AS conflicting_instants
FROM days
