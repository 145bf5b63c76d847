SELECT row_id, split_part(reasons, ',', 1) AS first_reason, reasons, tpep_pickup_datetime, tpep_dropoff_datetime,
    passenger_count, trip_distance, pulocationid, dolocationid, payment_type, fare_amount
FROM (
    SELECT *, concat_ws(',',
        if(pickup IS NULL, 'pickup', NULL),
        if(fare_ok, NULL, 'fare'),
        if(distance_ok, NULL, 'distance'),
        if(zones_ok, NULL, 'zones'),
        if(dropoff IS NULL, 'dropoff', NULL),
        if(trip_duration_minutes < 1, 'duration', NULL),
        if(trip_duration_minutes >= 1 AND distance_ok AND speed_mph > 80, 'speed', NULL)) AS reasons
    FROM {{timed_records trips_raw}}
    WHERE NOT is_valid
)
