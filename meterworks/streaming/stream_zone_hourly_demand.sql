SELECT pulocationid, date_trunc('hour', pickup) AS window_start, count(*) AS trips, sum(fare_amount) AS fare_total,
    coalesce(sum(passenger_count), 0)::BIGINT AS passengers
FROM {{valid_trips trips_raw}}
GROUP BY ALL
