WITH in_turn AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY delivery, row_id) AS row_id), row_id AS own_row_id
    FROM (SELECT *, 1 AS delivery FROM trips_raw UNION ALL SELECT *, 2 FROM trips_next)
)
SELECT delivery, own_row_id AS row_id, time_id, payment_id, hour, day, is_weekend, payment_type, fare_amount
FROM {{star_facts in_turn}}
