-- Each driver's hours and miles per week over the distinct timesheet rows.
SELECT driver_id, week,
       sum(hours_logged)::BIGINT AS logged_hours, sum(miles_logged)::BIGINT AS logged_miles
FROM $curate_timesheet
GROUP BY driver_id, week
