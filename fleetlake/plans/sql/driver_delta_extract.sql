SELECT * EXCLUDE (run_date), run_date AS load_date
FROM driver_updates
WHERE updated_at AT TIME ZONE 'UTC' >= run_date - INTERVAL 24 HOUR
