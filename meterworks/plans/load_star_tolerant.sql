WITH shaped AS (
    SELECT *, concat_ws(',',
        if('tpep_pickup_datetime' IN header, 'time_id', NULL),
        if('payment_type' IN header, 'payment_id', NULL),
        if('fare_amount' IN header, 'fare_amount', NULL),
        if('trip_distance' IN header, 'trip_distance', NULL),
        if('passenger_count' IN header, 'passenger_count', NULL)) AS shape
    FROM {{export_records feed_lines}}
), seen AS (
    SELECT *,
        min(row_id) OVER (PARTITION BY shape, hour, day, is_weekend) AS time_first_seen,
        min(row_id) OVER (PARTITION BY shape, payment_type) AS payment_first_seen
    FROM {{timed_records shaped}}
    WHERE shape <> ''
)
SELECT shape,
    if(shape LIKE '%time_id%', dense_rank() OVER (PARTITION BY shape ORDER BY time_first_seen), NULL) AS time_id,
    if(shape LIKE '%payment_id%', dense_rank() OVER (PARTITION BY shape ORDER BY payment_first_seen), NULL)
        AS payment_id,
    fare_amount, trip_distance, passenger_count
FROM seen
