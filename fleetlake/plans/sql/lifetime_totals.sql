-- Each driver's hours and miles over the distinct timesheet rows.
SELECT driver_id, sum(hours_logged)::BIGINT AS total_hours, sum(miles_logged)::BIGINT AS total_miles
FROM $curate_timesheet
GROUP BY driver_id
