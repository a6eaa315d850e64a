SELECT driver_id, name,
       (ssn::VARCHAR)[:4] || repeat('*', length((ssn::VARCHAR)[5:9])) || (ssn::VARCHAR)[10:]
           AS ssn_masked,
       certified, wage_plan, updated_at
FROM $driver_records
WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY driver_id
    ORDER BY updated_at DESC NULLS LAST, name DESC NULLS LAST, ssn_masked DESC NULLS LAST,
             certified DESC NULLS LAST, wage_plan DESC NULLS LAST) = 1
