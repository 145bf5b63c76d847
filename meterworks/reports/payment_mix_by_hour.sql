SELECT hour, is_weekend, count(*) AS trips,
    count(*) FILTER (payment_type = 1) / trips AS card_share,
    count(*) FILTER (payment_type = 2) / trips AS cash_share,
    count(*) FILTER (payment_type IS NULL) / trips AS missing_share,
    count(*) FILTER (payment_type NOT IN (1, 2)) / trips AS other_share,
    coalesce(sum(fare_amount) FILTER (payment_type = 1), 0) / sum(fare_amount) AS card_fare_share
FROM {{valid_trips trips_raw}}
GROUP BY hour, is_weekend
