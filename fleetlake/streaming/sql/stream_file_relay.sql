SELECT concat_ws(',', fields[1], fields[2], replace(event_type, ',', ' '), fields[4], fields[5],
                 coalesce(replace(route_name, ',', ' '), ''),
                 coalesce(strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), ''),
                 if(miles IS NULL, 'na', fields[8])) AS payload
FROM $judged_event_lines
WHERE reason IS NULL AND truck_id IS NOT NULL AND event_type IS NOT NULL
  AND longitude IS NOT NULL AND latitude IS NOT NULL
