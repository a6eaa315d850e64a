SELECT DISTINCT * FROM timesheet
