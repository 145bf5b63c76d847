WITH accepted AS (
    SELECT * FROM {{export_records feed_lines}} WHERE data_rows >= 100 AND len(absent) = 0 AND row_no <= 1000
)
SELECT time_id, payment_id, fare_amount, trip_distance, trip_duration_minutes, speed_mph, fare_per_mile,
    passenger_count, hour, day, is_weekend, payment_type
FROM {{star_facts accepted}}
