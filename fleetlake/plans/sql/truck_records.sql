-- One row per truck: the greatest of its register rows.
SELECT *
FROM trucks
WHERE truck_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY truck_id
    ORDER BY odometer DESC NULLS LAST, mpg DESC NULLS LAST, product DESC NULLS LAST,
             model DESC NULLS LAST, model_year DESC NULLS LAST) = 1
