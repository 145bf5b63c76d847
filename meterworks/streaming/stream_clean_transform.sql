SELECT row_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pulocationid,
    dolocationid, payment_type, fare_amount, trip_duration_minutes, speed_mph, fare_per_mile,
    hour AS pickup_hour, weekday AS pickup_day_of_week, is_weekend
FROM {{valid_trips trips_raw}}
