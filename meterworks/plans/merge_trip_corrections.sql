WITH merged AS {{corrected_records trips_raw}}
SELECT row_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pulocationid,
    dolocationid, payment_type, fare_amount, change_id, origin
FROM {{valid_trips merged}}
