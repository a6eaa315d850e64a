WITH changes AS (
    SELECT * FROM $driver_states
    QUALIFY (name, ssn, location, certified, wage_plan) IS DISTINCT FROM
        lag((name, ssn, location, certified, wage_plan))
            OVER (PARTITION BY driver_id ORDER BY updated_at)
)
SELECT * EXCLUDE (updated_at),
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY driver_id ORDER BY updated_at) AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
