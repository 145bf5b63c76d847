WITH deliveries AS (SELECT *, false AS is_added FROM trips_raw UNION ALL SELECT *, true FROM trips_next)
SELECT pickup::DATE AS pickup_date, count(*) AS trips, count(*) FILTER (is_added) AS added_trips,
    sum(fare_amount) AS fare_total,
    CASE added_trips WHEN 0 THEN 'untouched' WHEN trips THEN 'new' ELSE 'extended' END AS date_state
FROM {{valid_trips deliveries}}
GROUP BY pickup_date
