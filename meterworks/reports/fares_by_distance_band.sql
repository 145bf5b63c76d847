SELECT list_max([miles FOR miles IN [0, 1, 2, 5, 10, 20, 50] IF miles <= trip_distance]) AS band_from,
    CASE WHEN passenger_count = 1 THEN 'solo' WHEN passenger_count >= 2 THEN 'group' ELSE 'unknown' END AS riders,
    count(*) AS trips, avg(fare_amount) AS mean_fare, avg(fare_per_mile) AS mean_fare_per_mile,
    sum(fare_amount) / sum(trip_distance) AS pooled_fare_per_mile,
    sum(fare_amount) / sum(sum(fare_amount)) OVER () AS revenue_share
FROM {{valid_trips trips_raw}}
GROUP BY band_from, riders
