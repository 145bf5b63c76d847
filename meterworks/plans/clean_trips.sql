SELECT row_id, vendorid, pickup AS tpep_pickup_datetime,
    {{present tpep_dropoff_datetime}} AS tpep_dropoff_datetime,
    passenger_count, trip_distance, ratecodeid,
    {{present store_and_fwd_flag}} AS store_and_fwd_flag,
    pulocationid, dolocationid, payment_type, fare_amount,
    if(isnan(extra), NULL, extra) AS extra,
    if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
    if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
    if(isnan(total_amount), NULL, total_amount) AS total_amount,
    {{present remark}} AS remark
FROM {{timed_records trips_raw}}
WHERE is_clean
