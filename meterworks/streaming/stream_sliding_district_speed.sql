SELECT coalesce(district, 'unknown') AS district, window_start, count(*) AS trips, avg(speed_mph) AS mean_speed_mph,
    count(*) FILTER (speed_mph < 6) AS slow_trips
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, dropoff) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {{valid_trips trips_raw}}
)
LEFT JOIN zones ON location_id = pulocationid
GROUP BY ALL
