WITH outputs (output_name) AS (
    VALUES ('raw_events'), ('raw_timesheet'), ('timesheet'), ('driver_scd1'),
           ('driver_scd1_masked'), ('driver_scd2'), ('maintenance'), ('driver_risk'),
           ('speed_state')
), stored (stored_in, id) AS (
    SELECT 'raw_events', driver_id FROM $archive_raw_events
    UNION ALL SELECT 'raw_timesheet', driver_id FROM timesheet
    UNION ALL SELECT 'timesheet', driver_id FROM $curate_timesheet
    UNION ALL SELECT 'driver_scd1', driver_id FROM $driver_scd1_load
    UNION ALL SELECT 'driver_scd1_masked', driver_id FROM $masked_driver_dimension
    UNION ALL SELECT 'driver_scd2', driver_id FROM $driver_load_restart
    UNION ALL SELECT 'maintenance', truck_id FROM $curate_trucks
    UNION ALL SELECT 'driver_risk', driver_id
              FROM $driver_scd1_load LEFT JOIN $curate_trucks ON driver_id = truck_id
    UNION ALL SELECT 'speed_state', driver_id FROM $curate_events
)
SELECT output_name, count(stored_in) AS row_count, count(DISTINCT id) AS id_count
FROM outputs
LEFT JOIN stored ON stored_in = output_name
GROUP BY output_name
