SELECT row_id, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
    {{present store_and_fwd_flag}} AS store_and_fwd_flag,
    pulocationid, dolocationid, payment_type, fare_amount,
    {{finite extra}} AS extra,
    {{finite tip_amount}} AS tip_amount,
    {{finite tolls_amount}} AS tolls_amount,
    {{finite total_amount}} AS total_amount,
    {{present remark}} AS remark,
    trip_duration_minutes, speed_mph, {{finite fare_per_mile}} AS fare_per_mile,
    hour AS pickup_hour, weekday AS pickup_day_of_week, is_weekend
FROM {{valid_trips trips_raw}}
