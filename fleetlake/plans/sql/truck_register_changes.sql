WITH exported AS (
    SELECT * FROM $curate_trucks
    QUALIFY row_number() OVER (
        PARTITION BY truck_id
        ORDER BY odometer DESC NULLS LAST, mpg DESC NULLS LAST, product DESC NULLS LAST,
                 model DESC NULLS LAST, model_year DESC NULLS LAST) = 1
)
SELECT coalesce(earlier.truck_id, later.truck_id) AS truck_id,
       CASE WHEN earlier.truck_id IS NULL THEN 'added'
            WHEN later.truck_id IS NULL AND earlier.truck_id::VARCHAR IN (
                SELECT trim(split_part(line, ',', 1), '"') FROM truck_lines) THEN 'unreadable'
            WHEN later.truck_id IS NULL THEN 'removed'
            WHEN later.odometer < earlier.odometer THEN 'odometer_rollback'
            WHEN lower(trim(earlier.product, ' ')) <> lower(trim(later.product, ' '))
              OR lower(trim(earlier.model, ' ')) <> lower(trim(later.model, ' '))
              OR earlier.model_year <> later.model_year THEN 'respecified'
            WHEN later.odometer > earlier.odometer THEN 'driven'
            ELSE 'unchanged' END AS change,
       earlier.odometer AS old_odometer,
       later.odometer AS new_odometer
FROM $truck_records earlier
FULL JOIN exported later ON earlier.truck_id = later.truck_id
