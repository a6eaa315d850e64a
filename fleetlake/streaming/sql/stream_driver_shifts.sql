WITH marked AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY driver_id ORDER BY event_ts)
                  > INTERVAL 10 HOUR AS after_rest
    FROM $valid_messages
    WHERE timely
), numbered AS (
    SELECT *, count(*) FILTER (after_rest) OVER (PARTITION BY driver_id ORDER BY event_ts) AS shift
    FROM marked
)
SELECT driver_id,
       min(event_ts) AS shift_start,
       max(event_ts) AS shift_end,
       count(*) AS message_count,
       shift_end - shift_start > INTERVAL 14 HOUR AS over_limit
FROM numbered
GROUP BY driver_id, shift
