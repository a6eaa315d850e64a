SELECT driver_id, rpad(left(phone_digits, -5), length(phone_digits)::INTEGER, 'X') AS phone_masked
FROM $normalize_phones
