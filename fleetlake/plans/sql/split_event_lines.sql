-- Each event line with its fields, unquoted and trimmed.
SELECT line_id, file_name, line,
       list_transform(
           regexp_extract_all(line || ',', '( *"(?:-"|[^"])*" *|[^,]*),', 1),
           lambda field: CASE
               WHEN regexp_full_match(trim(field, ' '), '"(-"|[^"])*"')
               THEN trim(replace(trim(field, ' ')[2:-2], '-"', '"'), ' ')
               ELSE trim(field, ' ') END) AS fields
FROM event_lines
