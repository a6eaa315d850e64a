WITH RECURSIVE uses AS (
    SELECT * FROM (SELECT DISTINCT driver_id, truck_id FROM truck_events)
    WHERE COLUMNS(*) IS NOT NULL
), pools (driver_id, pool_id) USING KEY (driver_id) AS (
    SELECT DISTINCT driver_id, driver_id FROM uses
    UNION ALL
    SELECT known.driver_id, min(pools.pool_id)
    FROM pools
    JOIN uses own ON own.driver_id = pools.driver_id
    JOIN uses shared ON shared.truck_id = own.truck_id
    JOIN recurring.pools known ON known.driver_id = shared.driver_id
    WHERE pools.pool_id < known.pool_id
    GROUP BY known.driver_id
), sizes AS (
    SELECT pool_id,
           count(DISTINCT driver_id) AS driver_count, count(DISTINCT truck_id) AS truck_count
    FROM pools
    JOIN uses USING (driver_id)
    GROUP BY pool_id
)
SELECT driver_id, pool_id, driver_count, truck_count FROM pools JOIN sizes USING (pool_id)
