SELECT 'counts' AS index_name, count(*) AS merged_rows, count(DISTINCT driver_id) AS driver_count,
       coalesce(sum(event_count), 0)::BIGINT AS event_count
FROM $stream_violation_counts
UNION ALL
SELECT 'details', count(*), count(DISTINCT driver_id), coalesce(sum(event_count), 0)::BIGINT
FROM $stream_violation_details
UNION ALL
SELECT 'locations', count(*), count(DISTINCT driver_id), count(*)
FROM $stream_violation_locations
