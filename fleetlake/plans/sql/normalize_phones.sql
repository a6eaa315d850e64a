SELECT driver_id, regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits
FROM driver_contacts
