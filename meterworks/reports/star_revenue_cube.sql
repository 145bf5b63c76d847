SELECT grouping(hour, is_weekend, payment_type)::INT AS grouping_level, hour, is_weekend, payment_type,
    count(*) AS trips, sum(fare_amount) AS fare_total, sum(trip_distance) AS distance_total,
    avg(speed_mph) AS mean_speed_mph, sum(passenger_count)::BIGINT AS passengers
FROM {{valid_trips trips_raw}}
GROUP BY CUBE (hour, is_weekend, payment_type)
HAVING count(*) > 0
