-- Every record of a delivery with its times, its derived measures and whether it is a valid trip.
SELECT *,
    date_diff('microsecond', pickup, dropoff) / 1e6 AS seconds,
    seconds / 60 AS trip_duration_minutes,
    trip_distance / nullif(trip_duration_minutes / 60, 0) AS speed_mph,
    fare_amount / nullif(trip_distance, 0) AS fare_per_mile,
    hour(pickup)::INT AS hour,
    day(pickup)::INT AS day,
    (isodow(pickup) - 1)::INT AS weekday,
    coalesce(weekday >= 5, false) AS is_weekend,
    coalesce(fare_amount > 0 AND fare_amount <= 500, false) AS fare_ok,
    coalesce(trip_distance > 0 AND trip_distance <= 100, false) AS distance_ok,
    coalesce(pulocationid BETWEEN 1 AND 265 AND dolocationid BETWEEN 1 AND 265, false) AS zones_ok,
    pickup IS NOT NULL AND fare_ok AND distance_ok AND zones_ok AS is_clean,
    coalesce(is_clean AND trip_duration_minutes >= 1 AND speed_mph <= 80, false) AS is_valid
FROM (
    SELECT *, {{read_time tpep_pickup_datetime}} AS pickup, {{read_time tpep_dropoff_datetime}} AS dropoff
    FROM $1
)
