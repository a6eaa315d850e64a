-- The distinct stored events, with the facts about them that most reports use.
SELECT *,
       (event_ts AT TIME ZONE 'UTC')::DATE AS event_date,
       coalesce(event_type <> 'Perfect Driving', false) AS unsafe,
       coalesce(isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
                AND NOT (latitude = 0 AND longitude = 0), false) AS located,
       greatest(miles, 0) AS positive_miles
FROM (SELECT DISTINCT * FROM truck_events)
