SELECT row_id, strftime(pickup, '%Y%m%d')::INT AS date_id, pickup::DATE AS pickup_date, weekday AS day_of_week,
    is_weekend, hour AS pickup_hour,
    pulocationid, origin.zone_name AS pickup_zone, origin.district AS pickup_district,
    dolocationid, destination.zone_name AS dropoff_zone, destination.district AS dropoff_district,
    fare_amount
FROM {{valid_trips trips_raw}}
LEFT JOIN zones origin ON origin.location_id = pulocationid
LEFT JOIN zones destination ON destination.location_id = dolocationid
