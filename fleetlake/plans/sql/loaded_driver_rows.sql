-- Every row that a driver load takes. The full load comes before all others.
SELECT *, DATE '2024-03-20' AS load_date, DATE '0001-01-01' AS load_order FROM drivers
UNION ALL
SELECT *, load_date FROM $driver_delta_extract
