WITH unsigned AS (SELECT * REPLACE (abs(fare_amount) AS fare_amount), fare_amount < 0 AS is_reversal FROM trips_raw),
copies AS (
    SELECT *,
        dense_rank() OVER (ORDER BY pickup, dropoff, pulocationid, dolocationid, trip_distance, fare_amount) AS booking
    FROM {{valid_trips unsigned}}
), charges AS (
    SELECT *,
        count(DISTINCT (passenger_count, payment_type)) FILTER (is_reversal) OVER (PARTITION BY booking) AS reversals,
        row_number() OVER (PARTITION BY booking, is_reversal, passenger_count, payment_type) > 1 AS is_repeat
    FROM copies
    QUALIFY NOT is_reversal
), fates AS (
    SELECT *, CASE WHEN is_repeat THEN 'repeated'
        WHEN row_number() OVER (PARTITION BY booking, is_repeat) <= reversals THEN 'reversed' ELSE 'net' END AS fate
    FROM charges
)
SELECT pickup::DATE AS pickup_date,
    count(*) AS loaded_trips,
    count(*) FILTER (fate = 'repeated') AS repeated_trips,
    count(*) FILTER (fate = 'reversed') AS reversed_trips,
    count(*) FILTER (fate = 'net') AS net_trips,
    sum(fare_amount) AS loaded_fare,
    sum(if(fate = 'repeated', fare_amount, 0)) AS repeated_fare,
    sum(if(fate = 'reversed', fare_amount, 0)) AS reversed_fare,
    sum(if(fate = 'net', fare_amount, 0)) AS net_fare
FROM fates
GROUP BY ALL
