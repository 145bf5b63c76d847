WITH deliveries AS (SELECT *, true AS is_earlier FROM trips_raw UNION ALL SELECT *, false FROM trips_next)
SELECT row_id,
    CASE WHEN bool_or(is_earlier) OVER trip THEN 'resent' WHEN row_id > min(row_id) OVER trip THEN 'repeat'
        ELSE 'new' END AS verdict,
    min(row_id) FILTER (is_earlier) OVER trip AS earlier_row_id,
    count(*) FILTER (is_earlier) OVER trip AS earlier_copies
FROM {{valid_trips deliveries}}
WINDOW trip AS (
    PARTITION BY pickup, dropoff, passenger_count, trip_distance, pulocationid, dolocationid, payment_type, fare_amount
)
QUALIFY NOT is_earlier
