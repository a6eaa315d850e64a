SELECT * EXCLUDE (updated_at),
       strftime(updated_at AT TIME ZONE 'UTC', '%Y-%-m-%-d %-H:%-M:%-S') AS updated_text
FROM $driver_records
