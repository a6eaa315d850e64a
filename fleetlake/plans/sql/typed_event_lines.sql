-- Each event line with its values, null where a field is missing, empty or unreadable.
SELECT *,
       CASE WHEN regexp_full_match(fields[1], '-?[0-9]+')
            THEN TRY_CAST(fields[1] AS BIGINT) END AS driver_id,
       CASE WHEN regexp_full_match(fields[2], '-?[0-9]+')
            THEN TRY_CAST(fields[2] AS BIGINT) END AS truck_id,
       nullif(fields[3], '') AS event_type,
       CASE WHEN regexp_full_match(fields[4], '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(fields[4] AS DOUBLE) END AS longitude,
       CASE WHEN regexp_full_match(fields[5], '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(fields[5] AS DOUBLE) END AS latitude,
       nullif(fields[6], '') AS route_name,
       CASE WHEN fields[7][12:13] > '23' THEN NULL
            WHEN regexp_full_match(fields[7], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN TRY_CAST(fields[7] || 'Z' AS TIMESTAMPTZ)
            WHEN regexp_full_match(
                fields[7], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(fields[7] AS TIMESTAMPTZ) END AS event_ts,
       CASE WHEN regexp_full_match(fields[8], '-?[0-9]+')
            THEN TRY_CAST(fields[8] AS INTEGER) END AS miles
FROM $split_event_lines
