SELECT row_number() OVER (
           ORDER BY event_ts DESC NULLS LAST, driver_id, truck_id NULLS FIRST,
                    event_type NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST,
                    route_name NULLS FIRST, miles NULLS FIRST
       )::INTEGER AS row_no,
       *
FROM (SELECT DISTINCT * FROM truck_events WHERE driver_id IS NOT NULL)
QUALIFY row_no <= 20
