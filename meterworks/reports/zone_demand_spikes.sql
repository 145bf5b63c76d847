WITH hours AS (
    SELECT pulocationid, date_trunc('hour', pickup) AS hour_start, count(*) AS trips
    FROM {{valid_trips trips_raw}}
    WHERE year(pickup) = 2018
    GROUP BY ALL
), shifted AS (
    SELECT pulocationid, hour_start + to_days(unnest([7, 14, 21, 28])) AS hour_start, trips AS earlier FROM hours
)
SELECT pulocationid, hour_start, trips, coalesce(sum(earlier), 0) / 4 AS baseline, trips / nullif(baseline, 0) AS ratio
FROM hours LEFT JOIN shifted USING (pulocationid, hour_start)
WHERE trips >= 5 AND hour_start::DATE >= (SELECT min(hour_start)::DATE + 28 FROM hours)
GROUP BY pulocationid, hour_start, trips
HAVING trips > 3 * baseline
