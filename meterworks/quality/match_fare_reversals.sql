WITH bookings AS (
    SELECT *, abs(fare_amount) AS amount,
        dense_rank() OVER (ORDER BY pickup, dropoff, pulocationid, dolocationid, trip_distance, amount) AS trip
    FROM {{timed_records trips_raw}}
    WHERE seconds IS NOT NULL AND isfinite(fare_amount)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trip, fare_amount ORDER BY row_id) AS turn FROM bookings
)
SELECT reversal.row_id AS reversal_row_id, reversal.amount, charge.row_id AS charge_row_id,
    charge.payment_type AS charge_payment_type
FROM (SELECT * FROM ranked WHERE fare_amount < 0) reversal
LEFT JOIN (SELECT * FROM ranked WHERE fare_amount > 0) charge USING (trip, turn)
