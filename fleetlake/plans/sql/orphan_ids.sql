WITH orphans (check_name, missing_id) AS (
    SELECT 'event_driver', driver_id FROM truck_events ANTI JOIN drivers USING (driver_id)
    UNION ALL
    SELECT 'event_truck', truck_id FROM truck_events ANTI JOIN trucks USING (truck_id)
    UNION ALL
    SELECT 'event_timesheet', driver_id FROM truck_events ANTI JOIN timesheet USING (driver_id)
    UNION ALL
    SELECT 'timesheet_driver', driver_id FROM timesheet ANTI JOIN drivers USING (driver_id)
)
SELECT check_name, missing_id, count(*) AS row_count FROM orphans GROUP BY ALL
