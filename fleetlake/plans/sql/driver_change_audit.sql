WITH attributes AS (
    SELECT driver_id, updated_at,
           unnest(['name', 'ssn', 'location', 'certified', 'wage_plan']) AS attribute,
           unnest([name, ssn::VARCHAR, location, certified, wage_plan]) AS content
    FROM $driver_states
)
SELECT driver_id, updated_at AS changed_at, attribute,
       CASE WHEN attribute <> 'ssn' THEN lag(content) OVER in_time END AS old_value,
       CASE WHEN attribute <> 'ssn' THEN content END AS new_value
FROM attributes
WINDOW in_time AS (PARTITION BY driver_id, attribute ORDER BY updated_at)
QUALIFY row_number() OVER in_time > 1 AND content IS DISTINCT FROM lag(content) OVER in_time
