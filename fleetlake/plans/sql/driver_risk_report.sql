SELECT driver_id, truck_id, ssn, predict_maintenance, fuel_efficiency, total_miles, odometer
FROM drivers
LEFT JOIN $maintenance_report ON driver_id = truck_id
