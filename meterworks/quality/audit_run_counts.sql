WITH records AS (
    SELECT *, CASE
        WHEN coalesce(isnan(fare_amount) OR isnan(trip_distance) OR tpep_pickup_datetime = '', true) THEN 1
        WHEN pickup IS NULL THEN 2
        WHEN NOT fare_ok THEN 3
        WHEN NOT distance_ok THEN 4
        WHEN NOT zones_ok THEN 5
        WHEN NOT is_valid THEN 6
        ELSE 7 END AS stopped_at
    FROM {{timed_records trips_raw}}
), trips AS (SELECT * FROM records WHERE is_valid)
SELECT step_no, step_name,
    (SELECT count(*) FROM records WHERE stopped_at >= step_no) AS rows_in,
    (SELECT count(*) FROM records WHERE stopped_at = step_no) AS rows_removed,
    (SELECT count(*) FROM records WHERE stopped_at > step_no) AS rows_out
FROM (VALUES (1, 'required'), (2, 'pickup'), (3, 'fare'), (4, 'distance'), (5, 'zones'), (6, 'anomalies'))
    steps(step_no, step_name)
UNION ALL SELECT 7, 'dim_time', count(*), NULL, count(DISTINCT (hour, day, is_weekend)) FROM trips
UNION ALL SELECT 8, 'dim_payment', count(*), NULL, count(DISTINCT [payment_type]) FROM trips
UNION ALL SELECT 9, 'fact_trips', count(*), NULL, count(*) FROM trips
