WITH flows AS (
    SELECT coalesce(origin.district, 'unknown') AS from_district,
        coalesce(destination.district, 'unknown') AS to_district,
        count(*) AS trips, sum(fare_amount) AS fare_total, avg(trip_duration_minutes) AS mean_minutes
    FROM {{valid_trips trips_raw}}
    LEFT JOIN zones origin ON origin.location_id = pulocationid
    LEFT JOIN zones destination ON destination.location_id = dolocationid
    GROUP BY ALL
)
SELECT there.*, there.trips / sum(there.trips) OVER (PARTITION BY there.from_district) AS origin_share,
    coalesce(back.trips, 0) AS return_trips
FROM flows there
LEFT JOIN flows back ON back.from_district = there.to_district AND back.to_district = there.from_district
