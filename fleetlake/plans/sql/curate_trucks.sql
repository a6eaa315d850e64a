SELECT DISTINCT * EXCLUDE (line_id) FROM $sound_truck_lines
