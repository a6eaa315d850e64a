SELECT 'raw_events' AS stage, count(*) AS row_count FROM event_lines WHERE trim(line, ' ') <> ''
UNION ALL SELECT 'cleansed_events', count(*) FROM $curate_events
UNION ALL SELECT 'driver_history', count(*) FROM drivers
UNION ALL SELECT 'driver_delta', count(*) FROM $driver_delta_extract
