-- One state per driver and update time: the greatest of their records.
SELECT *
FROM $driver_records
WHERE driver_id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY driver_id, updated_at
    ORDER BY name DESC NULLS LAST, ssn DESC NULLS LAST, location DESC NULLS LAST,
             certified DESC NULLS LAST, wage_plan DESC NULLS LAST) = 1
