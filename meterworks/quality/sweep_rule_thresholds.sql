WITH records AS {{timed_records trips_raw}}, combinations AS (
    SELECT *, unnest([30, 60, 120]) AS min_seconds
    FROM (
        SELECT *, unnest([60, 80, 100]) AS max_speed
        FROM (SELECT *, unnest([25, 50, 100, 200]) AS max_distance FROM unnest([100, 250, 500, 1000]) _(max_fare))
    )
)
SELECT max_fare, max_distance, max_speed, min_seconds, count(row_id) AS kept_trips,
    (SELECT count(*) FROM records) - count(row_id) AS removed_trips, coalesce(sum(fare_amount), 0) AS fare_total
FROM combinations LEFT JOIN (SELECT * FROM records WHERE zones_ok AND fare_amount > 0 AND trip_distance > 0)
    ON fare_amount <= max_fare AND trip_distance <= max_distance AND speed_mph <= max_speed AND seconds >= min_seconds
GROUP BY max_fare, max_distance, max_speed, min_seconds
