SELECT driver_id, regexp_replace(email, '@[^.]+\.', '@*****.', 'g') AS email_masked
FROM driver_contacts
