WITH filed AS (
    SELECT DISTINCT driver_id, truck_id, date_trunc('second', event_ts) AS event_ts, 1 AS in_file
    FROM $curate_events
    WHERE truck_id IS NOT NULL AND event_ts IS NOT NULL
), queued AS (
    SELECT DISTINCT driver_id, truck_id, event_ts, 1 AS in_queue
    FROM $valid_messages
    WHERE event_ts IS NOT NULL
)
SELECT (event_ts AT TIME ZONE 'UTC')::DATE AS event_date,
       count(in_file + in_queue) AS in_both,
       count(*) FILTER (in_queue IS NULL) AS file_only,
       count(*) FILTER (in_file IS NULL) AS stream_only
FROM filed
FULL JOIN queued USING (driver_id, truck_id, event_ts)
GROUP BY 1
