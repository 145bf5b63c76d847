SELECT moment, payment_id, payment_type, count(*) AS trips, count(*) FILTER (is_weekend) AS weekend_trips,
    sum(fare_amount) AS fare_total
FROM (
    SELECT *, unnest(['first', 'after_stop']) AS moment FROM {{star_facts trips_raw}}
    UNION ALL
    SELECT *, 'after_retry' FROM {{star_facts trips_next}}
)
GROUP BY ALL
