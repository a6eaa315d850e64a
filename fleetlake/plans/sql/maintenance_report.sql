SELECT truck_id,
       CASE WHEN total_miles > 10000 AND odometer > 150000 AND product = 'Gasoline'
            THEN 'maintenance' ELSE 'no maintenance' END AS predict_maintenance,
       CASE WHEN mpg >= 30 THEN 'efficient' ELSE 'high cost' END AS fuel_efficiency,
       total_miles, odometer, product
FROM (SELECT DISTINCT * FROM trucks WHERE truck_id IS NOT NULL)
LEFT JOIN $lifetime_totals ON driver_id = truck_id
