SELECT DISTINCT message_id, messages.driver_id, event_type, name, location, certified
FROM $valid_messages messages
LEFT JOIN $loaded_driver_rows loaded
    ON loaded.driver_id = messages.driver_id
   AND load_order <= (received_at AT TIME ZONE 'UTC')::DATE
WHERE unsafe
QUALIFY rank() OVER (PARTITION BY message_id ORDER BY load_order DESC) = 1
