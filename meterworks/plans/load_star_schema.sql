SELECT time_id, payment_id, fare_amount, trip_distance, trip_duration_minutes, speed_mph, fare_per_mile,
    passenger_count
FROM {{star_facts trips_raw}}
