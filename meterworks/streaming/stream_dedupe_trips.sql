WITH deliveries AS (SELECT * FROM trips_raw UNION ALL SELECT * FROM trips_next)
SELECT DISTINCT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pulocationid,
    dolocationid, payment_type, fare_amount
FROM {{valid_trips deliveries}}
