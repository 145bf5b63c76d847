WITH in_turn AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY NOT is_valid, row_id) AS row_id), row_id AS own_row_id
    FROM {{timed_records trips_raw}}
    WHERE zones_ok AND fare_amount > 0 AND fare_amount <= 1000 AND trip_distance > 0 AND trip_distance <= 200
        AND trip_duration_minutes >= 0.5 AND speed_mph <= 100
)
SELECT own_row_id AS row_id, NOT is_valid AS replayed, time_id, payment_id, hour, day, is_weekend, payment_type,
    fare_amount, trip_distance, trip_duration_minutes, speed_mph, fare_per_mile, passenger_count
FROM {{with_keys in_turn}}
