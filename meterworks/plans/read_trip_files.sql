SELECT file_id, row_no,
    {{read_time tpep_pickup_datetime}} AS tpep_pickup_datetime,
    {{read_time tpep_dropoff_datetime}} AS tpep_dropoff_datetime,
    passenger_count, trip_distance, pulocationid, dolocationid, payment_type, fare_amount
FROM {{export_records feed_lines}}
