SELECT text_hash AS location_hash,
       count(DISTINCT stripped) AS address_count,
       count(DISTINCT driver_id) AS driver_count
FROM $driver_records
JOIN $text_hashes ON location = original
GROUP BY text_hash
HAVING address_count > 1
