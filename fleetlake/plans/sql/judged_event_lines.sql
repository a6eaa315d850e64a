-- Each event line with its cleansed values and, if it is rejected on its own account, the reason.
SELECT * REPLACE (nullif(event_type, 'na') AS event_type, nullif(route_name, 'na') AS route_name),
       CASE WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN len(fields) <> 8 THEN 'field_count'
            WHEN list_max(list_transform(fields, lambda field: length(field))) > 100 THEN 'too_long'
            WHEN (driver_id IS NULL AND fields[1] NOT IN ('', 'na'))
              OR (truck_id IS NULL AND fields[2] NOT IN ('', 'na'))
              OR (longitude IS NULL AND fields[4] NOT IN ('', 'na'))
              OR (latitude IS NULL AND fields[5] NOT IN ('', 'na'))
              OR (event_ts IS NULL AND fields[7] NOT IN ('', 'na'))
              OR (miles IS NULL AND fields[8] NOT IN ('', 'na')) THEN 'bad_value'
            WHEN driver_id IS NULL THEN 'no_driver' END AS reason
FROM $typed_event_lines
