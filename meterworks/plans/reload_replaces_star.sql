SELECT time_id, payment_id, fare_amount, trip_distance, trip_duration_minutes, speed_mph, fare_per_mile,
    passenger_count, hour, day, is_weekend, payment_type
FROM {{star_facts trips_next}}
