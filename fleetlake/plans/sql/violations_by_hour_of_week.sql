WITH week AS (
    SELECT (range // 24 + 1)::INTEGER AS weekday, (range % 24)::INTEGER AS local_hour
    FROM range(168)
), events AS (
    SELECT isodow(event_ts AT TIME ZONE 'America/Chicago') AS weekday,
           hour(event_ts AT TIME ZONE 'America/Chicago') AS local_hour,
           unsafe
    FROM $distinct_events
)
SELECT week.weekday, week.local_hour,
       count(unsafe) AS event_count,
       count(*) FILTER (unsafe) AS violation_count,
       violation_count / nullif(event_count, 0) AS violation_rate
FROM week
LEFT JOIN events USING (weekday, local_hour)
GROUP BY 1, 2
