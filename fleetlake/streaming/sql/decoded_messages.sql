-- Every message with its typed fields and whether it is valid.
WITH typed AS (
    SELECT message_id, received_at, len(fields) AS field_count,
           CASE WHEN regexp_full_match(fields[1], '-?[0-9]+')
                THEN TRY_CAST(fields[1] AS BIGINT) END AS driver_id,
           CASE WHEN regexp_full_match(fields[2], '-?[0-9]+')
                THEN TRY_CAST(fields[2] AS BIGINT) END AS truck_id,
           fields[3] AS event_type,
           CASE WHEN regexp_full_match(fields[4], '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(fields[4] AS DOUBLE) END AS longitude,
           CASE WHEN regexp_full_match(fields[5], '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(fields[5] AS DOUBLE) END AS latitude,
           fields[6] AS route_name,
           CASE WHEN regexp_full_match(fields[7], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                THEN TRY_CAST(fields[7] || 'Z' AS TIMESTAMPTZ) END AS event_ts,
           CASE WHEN regexp_full_match(fields[8], '-?[0-9]+')
                THEN TRY_CAST(fields[8] AS INTEGER) END AS miles
    FROM (SELECT *, string_split(rtrim(payload, ','), ',') AS fields FROM event_messages)
)
SELECT * EXCLUDE (field_count),
       driver_id IS NOT NULL AND truck_id IS NOT NULL AND longitude IS NOT NULL
           AND latitude IS NOT NULL AND field_count >= 8 AS is_valid,
       event_type <> 'Perfect Driving' AS unsafe,
       abs(epoch_us(received_at) - epoch_us(event_ts)) <= 3600000000 AS timely
FROM typed
