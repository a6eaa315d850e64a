SELECT * EXCLUDE (load_date, load_order), arg_max(load_date, load_order) OVER () AS load_date
FROM $loaded_driver_rows
QUALIFY driver_id IS NULL OR load_order = max(load_order) OVER (PARTITION BY driver_id)
