SELECT service_area, payment_type, count(*) AS trips, count(*) FILTER (usable) AS usable_trips,
    count(*) FILTER (usable AND tip_amount > 0) AS tipped_trips, sum(tip_amount) FILTER (usable) AS tip_total,
    tip_total / sum(fare_amount) FILTER (usable) AS tip_rate
FROM (SELECT *, isfinite(tip_amount) AND tip_amount >= 0 AS usable FROM {{valid_trips trips_raw}})
LEFT JOIN zones ON location_id = pulocationid
GROUP BY service_area, payment_type
