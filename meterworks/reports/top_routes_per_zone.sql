SELECT pulocationid,
    (row_number() OVER (PARTITION BY pulocationid ORDER BY trips DESC, dolocationid))::INT AS route_rank,
    dolocationid, origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone, trips,
    trips / sum(trips) OVER (PARTITION BY pulocationid) AS share, fare_total
FROM (
    SELECT pulocationid, dolocationid, count(*) AS trips, sum(fare_amount) AS fare_total
    FROM {{valid_trips trips_raw}}
    GROUP BY ALL
)
LEFT JOIN zones origin ON origin.location_id = pulocationid
LEFT JOIN zones destination ON destination.location_id = dolocationid
QUALIFY route_rank <= 3
