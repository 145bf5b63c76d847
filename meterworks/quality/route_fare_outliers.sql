WITH trips AS {{valid_trips trips_raw}}, routes AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
        list_sort(list(fare_per_mile))[(count(*) + 1) // 2] AS route_median
    FROM trips
    GROUP BY ALL
)
SELECT row_id, pulocationid, dolocationid, fare_per_mile, route_median, route_trips,
    CASE WHEN fare_per_mile > 3 * route_median THEN 'high' WHEN 3 * fare_per_mile < route_median THEN 'low' END
        AS direction
FROM trips JOIN routes USING (pulocationid, dolocationid)
WHERE route_trips >= 5 AND direction IS NOT NULL
