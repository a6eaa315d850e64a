WITH source AS (
    SELECT DISTINCT * EXCLUDE (run_date)
    FROM (FROM driver_updates UNION ALL SELECT *, DATE '0001-01-01' FROM drivers)
    WHERE driver_id IS NOT NULL
    QUALIFY run_date = max(run_date) OVER (PARTITION BY driver_id)
), stored AS (
    SELECT * EXCLUDE (load_date) FROM $driver_scd1_load WHERE driver_id IS NOT NULL
), differing AS (
    (FROM source EXCEPT FROM stored) UNION (FROM stored EXCEPT FROM source)
)
SELECT *, if(driver_id IN (SELECT driver_id FROM stored), 'stale', 'missing') AS finding
FROM source
WHERE driver_id IN (SELECT driver_id FROM differing)
