-- The messages that hold an event.
SELECT * FROM $decoded_messages WHERE is_valid
