SELECT least(greatest(floor(logged_hours / 10) * 10, 0), 80)::INTEGER AS hours_band,
       count(DISTINCT (weeks.driver_id, weeks.week)) AS driver_weeks,
       count(*) AS event_count,
       count(*) FILTER (unsafe) AS violation_count,
       violation_count / event_count AS violation_rate
FROM $distinct_events events
JOIN $weekly_totals weeks ON weeks.driver_id = events.driver_id AND weeks.week = week(event_date)
GROUP BY 1
