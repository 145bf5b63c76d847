SELECT min(row_id) AS row_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    pulocationid, dolocationid, payment_type, fare_amount, count(*) AS copies, max(row_id) AS last_row_id
FROM {{valid_trips trips_raw}}
GROUP BY ALL
