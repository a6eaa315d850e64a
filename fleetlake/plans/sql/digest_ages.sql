SELECT driver_id, to_base64(unhex(sha1(age::VARCHAR))) AS age_digest
FROM driver_contacts
