WITH dated AS (
    SELECT pickup::DATE AS pickup_date, fare_amount FROM {{valid_trips trips_raw}} WHERE year(pickup) = 2018
), calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS pickup_date FROM dated
), days AS (
    SELECT pickup_date, count(fare_amount) AS trips, coalesce(sum(fare_amount), 0) AS fare_total
    FROM calendar LEFT JOIN dated USING (pickup_date)
    GROUP BY ALL
)
SELECT *, avg(fare_total) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS mean_7_days,
    fare_total / nullif(lag(fare_total, 7) OVER (ORDER BY pickup_date), 0) AS week_ratio,
    sum(fare_total) OVER (PARTITION BY month(pickup_date) ORDER BY pickup_date) AS month_to_date
FROM days
