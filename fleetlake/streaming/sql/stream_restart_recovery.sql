SELECT *
FROM (SELECT driver_id, sum(event_count)::BIGINT AS counted_events
      FROM $stream_violation_counts GROUP BY driver_id)
JOIN (SELECT driver_id, sum(event_count)::BIGINT AS detailed_events
      FROM $stream_violation_details GROUP BY driver_id) USING (driver_id)
