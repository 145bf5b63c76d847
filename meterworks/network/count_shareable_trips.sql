SELECT row_id, pulocationid, dolocationid,
    count(*) OVER (route RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING) - 1 AS partners,
    least(
        date_diff('microsecond', lag(pickup) OVER route, pickup),
        date_diff('microsecond', pickup, lead(pickup) OVER route)
    ) / 1e6 AS nearest_seconds
FROM {{valid_trips trips_raw}}
WINDOW route AS (PARTITION BY pulocationid, dolocationid ORDER BY pickup)
QUALIFY partners > 0
