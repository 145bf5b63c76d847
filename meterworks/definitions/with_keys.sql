-- Trips with their surrogate keys, numbered by each member's lowest row_id.
SELECT *,
    dense_rank() OVER (ORDER BY time_first_seen) AS time_id,
    dense_rank() OVER (ORDER BY payment_first_seen) AS payment_id
FROM (
    SELECT *,
        min(row_id) OVER (PARTITION BY hour, day, is_weekend) AS time_first_seen,
        min(row_id) OVER (PARTITION BY payment_type) AS payment_first_seen
    FROM $1
)
