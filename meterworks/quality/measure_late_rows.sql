SELECT CASE WHEN late = 0 THEN 'in_order' WHEN late <= 3600 THEN 'hour' WHEN late <= 86400 THEN 'day'
        WHEN late <= 604800 THEN 'week' ELSE 'more' END AS band,
    count(*) AS trips, count(*) / sum(count(*)) OVER () AS share, max(late) AS max_late_seconds
FROM (
    SELECT date_diff('microsecond', pickup, max(pickup) OVER (ORDER BY row_id)) / 1e6 AS late
    FROM {{valid_trips trips_raw}}
    WHERE year(pickup) = 2018
)
GROUP BY band
