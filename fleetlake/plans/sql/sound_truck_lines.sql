-- The register's well-formed lines that name a truck, with their values.
WITH split AS (
    SELECT line_id, list_transform(
               regexp_extract_all(line || ',', '("(?:""|[^"])*"|[^,]*),', 1),
               lambda field: CASE WHEN regexp_full_match(field, '"(""|[^"])*"')
                                  THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM truck_lines
), typed AS (
    SELECT line_id, fields,
           TRY_CAST(fields[1] AS BIGINT) AS truck_id,
           TRY_CAST(fields[2] AS INTEGER) AS odometer,
           nullif(fields[3], '') AS product,
           TRY_CAST(fields[4] AS INTEGER) AS mpg,
           nullif(fields[5], '') AS model,
           TRY_CAST(fields[6] AS INTEGER) AS model_year
    FROM split
)
SELECT line_id, truck_id, odometer, product, mpg, model, model_year
FROM typed
WHERE len(fields) = 6
  AND list_max(list_transform(fields, lambda field: length(field))) <= 100
  AND list_bool_and(list_transform(
          list_select(fields, [1, 2, 4, 6]), lambda field: regexp_full_match(field, '(-?[0-9]+)?')))
  AND truck_id IS NOT NULL
  AND (odometer IS NOT NULL OR fields[2] = '')
  AND (mpg IS NOT NULL OR fields[4] = '')
  AND (model_year IS NOT NULL OR fields[6] = '')
