WITH published AS MATERIALIZED (FROM $driver_scd1_load)
SELECT 'table' AS kind, * FROM $daily_batch_load WHERE output_name NOT LIKE 'raw%'
UNION ALL (
    WITH drivers AS (FROM published)
    SELECT 'index', index_name, merged_rows, driver_count FROM $live_violation_job
)
