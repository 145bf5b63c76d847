WITH records AS (
    SELECT * REPLACE (abs(fare_amount) AS fare_amount, row_number() OVER (ORDER BY delivery, row_id) AS row_id),
        row_id AS own_row_id, fare_amount < 0 AS is_reversal
    FROM (
        SELECT *, 1 AS delivery FROM {{corrected_records trips_raw}}
        UNION ALL BY NAME
        SELECT *, 2 AS delivery FROM trips_next
    )
), once AS (
    SELECT *,
        dense_rank() OVER (ORDER BY pickup, dropoff, pulocationid, dolocationid, trip_distance, fare_amount) AS booking
    FROM {{valid_trips records}}
    QUALIFY row_id = min(row_id) OVER (
        PARTITION BY pickup, dropoff, pulocationid, dolocationid, trip_distance, fare_amount, is_reversal,
            passenger_count, payment_type
    )
), remaining AS (
    SELECT * FROM once
    QUALIFY NOT is_reversal AND row_number() OVER (PARTITION BY booking, is_reversal ORDER BY row_id)
        > sum(is_reversal::INT) OVER (PARTITION BY booking)
)
SELECT delivery, own_row_id AS row_id, time_id, payment_id, hour, day, is_weekend, payment_type, fare_amount,
    trip_distance, passenger_count
FROM {{with_keys remaining}}
