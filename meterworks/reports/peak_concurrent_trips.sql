WITH pieces AS (
    SELECT pickup, dropoff, unnest(range(pickup::DATE::TIMESTAMP, dropoff, INTERVAL 1 DAY)) AS midnight
    FROM {{valid_trips trips_raw}}
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY midnight ORDER BY moment)::BIGINT AS level
    FROM (
        SELECT midnight, greatest(pickup, midnight) AS moment, 1 AS change FROM pieces
        UNION ALL SELECT midnight, dropoff, -1 FROM pieces
    )
)
SELECT midnight::DATE AS service_date, count(*) FILTER (change = 1) AS active_trips, max(level) AS peak_trips,
    first(moment ORDER BY level DESC, moment) AS peak_at
FROM levels
GROUP BY ALL
