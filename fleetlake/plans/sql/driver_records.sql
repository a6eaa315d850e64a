-- Every driver row ever seen.
SELECT * FROM drivers
UNION ALL
SELECT * EXCLUDE (run_date) FROM driver_updates
