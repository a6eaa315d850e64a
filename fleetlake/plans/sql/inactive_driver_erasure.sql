WITH active AS (
    SELECT driver_id FROM timesheet WHERE week >= 9
    UNION
    SELECT driver_id
    FROM (
        SELECT driver_id, event_ts AS seen_at FROM truck_events
        UNION ALL SELECT driver_id, updated_at FROM drivers
        UNION ALL SELECT driver_id, updated_at FROM driver_updates
    )
    WHERE driver_id IS NOT NULL AND seen_at >= TIMESTAMPTZ '2024-02-26 00:00:00+00'
), held AS (
    SELECT 'driver_scd1' AS table_name, driver_id, count(*) AS row_count,
           count(name) + count(ssn) + count(location) AS personal_values
    FROM $driver_scd1_load GROUP BY driver_id
    UNION ALL
    SELECT 'driver_scd1_masked', driver_id, count(*),
           count(name) + count(ssn_masked) + count(location_hash)
    FROM $masked_driver_dimension GROUP BY driver_id
    UNION ALL
    SELECT 'driver_scd2', driver_id, count(*), count(name) + count(ssn) + count(location)
    FROM $driver_load_restart GROUP BY driver_id
    UNION ALL
    SELECT 'contacts', driver_id, count(*), count(email) + count(phone) + count(age)
    FROM driver_contacts GROUP BY driver_id
), judged AS (
    SELECT *, driver_id IS NOT NULL AND driver_id NOT IN (FROM active) AS inactive FROM held
)
SELECT table_name, driver_id, inactive, row_count,
       if(inactive, 0, personal_values) AS personal_values
FROM judged
