WITH main_trucks AS (
    SELECT driver_id, truck_id
    FROM $distinct_events
    WHERE driver_id IS NOT NULL AND truck_id IS NOT NULL
    GROUP BY driver_id, truck_id
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY count(*) DESC, truck_id) = 1
)
SELECT truck_id, odometer, product,
       count(driver_id) AS driver_count,
       sum(total_miles)::BIGINT AS total_miles,
       if(sum(total_miles) > 10000 AND odometer > 150000 AND product = 'Gasoline',
          'maintenance', 'no maintenance') AS predict_maintenance
FROM $truck_records
LEFT JOIN main_trucks USING (truck_id)
LEFT JOIN $lifetime_totals USING (driver_id)
GROUP BY truck_id, odometer, product
