WITH unseen AS (
    SELECT * FROM $loaded_driver_rows
    QUALIFY load_order = min(load_order) OVER (PARTITION BY driver_id, updated_at)
)
SELECT driver_id,
       row_number() OVER (
           PARTITION BY driver_id, CASE WHEN driver_id IS NULL THEN load_order END
           ORDER BY load_order, updated_at NULLS FIRST, name NULLS FIRST, ssn NULLS FIRST,
                    location NULLS FIRST, certified NULLS FIRST, wage_plan NULLS FIRST
       )::INTEGER AS version,
       name, ssn, location, certified, wage_plan, updated_at, load_date
FROM unseen
