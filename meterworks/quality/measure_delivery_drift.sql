WITH deliveries AS (SELECT *, true AS is_old FROM trips_raw UNION ALL SELECT *, false FROM trips_next),
trips AS {{valid_trips deliveries}}, histogram AS (
    SELECT name AS measure, value, count(*) FILTER (is_old) AS olds, count(*) FILTER (NOT is_old) AS news
    FROM (UNPIVOT trips ON fare_amount, trip_distance, trip_duration_minutes, speed_mph, fare_per_mile)
    GROUP BY ALL
), shares AS (
    SELECT *,
        sum(olds) OVER up_to / nullif(sum(olds) OVER whole, 0) AS old_share,
        sum(news) OVER up_to / nullif(sum(news) OVER whole, 0) AS new_share
    FROM histogram
    WINDOW whole AS (PARTITION BY measure), up_to AS (PARTITION BY measure ORDER BY value)
)
SELECT measure, coalesce(sum(olds), 0)::BIGINT AS old_trips, coalesce(sum(news), 0)::BIGINT AS new_trips,
    sum(value * olds) / nullif(old_trips, 0) AS old_mean, sum(value * news) / nullif(new_trips, 0) AS new_mean,
    max(abs(old_share - new_share)) AS max_gap
FROM unnest(['fare_amount', 'trip_distance', 'trip_duration_minutes', 'speed_mph', 'fare_per_mile']) _(measure)
LEFT JOIN shares USING (measure)
GROUP BY measure
