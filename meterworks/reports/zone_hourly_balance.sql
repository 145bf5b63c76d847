WITH trips AS {{valid_trips trips_raw}}, hours AS (
    SELECT location_id, date_trunc('hour', moment) AS hour_start,
        count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
    FROM (
        SELECT pulocationid AS location_id, pickup AS moment, true AS is_pickup FROM trips
        UNION ALL SELECT dolocationid, dropoff, false FROM trips
    )
    GROUP BY ALL
)
SELECT *, dropoffs - pickups AS net_cabs,
    (sum(dropoffs - pickups) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT
        AS day_net_cabs
FROM hours
