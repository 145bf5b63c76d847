SELECT row_id, trip_duration_minutes,
    {{finite speed_mph}} AS speed_mph,
    CASE WHEN isfinite(trip_distance) THEN {{finite fare_per_mile}} END AS fare_per_mile,
    hour AS pickup_hour, weekday AS pickup_day_of_week, is_weekend, day AS pickup_day_of_month
FROM {{timed_records trips_raw}}
