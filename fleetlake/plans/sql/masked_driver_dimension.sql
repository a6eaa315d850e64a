SELECT driver_id, name,
       (ssn::VARCHAR)[:4] || repeat('*', length((ssn::VARCHAR)[5:9])) || (ssn::VARCHAR)[10:]
           AS ssn_masked,
       text_hash AS location_hash, certified, wage_plan, updated_at, load_date
FROM $driver_scd1_load
LEFT JOIN $text_hashes ON location = original
