SELECT driver_id, text_hash AS email_hash,
       phone[:4] || repeat('*', length(phone[5:9])) || phone[10:] AS phone_masked
FROM driver_contacts
LEFT JOIN $text_hashes ON email = original
