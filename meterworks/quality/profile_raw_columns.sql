WITH cells AS (
    SELECT name, value::VARCHAR AS value, value::DOUBLE AS size
    FROM (UNPIVOT trips_raw ON vendorid, passenger_count, ratecodeid, pulocationid, dolocationid, payment_type)
    UNION ALL
    SELECT name, if(value = 0, '0', value::VARCHAR), {{finite value}}
    FROM (UNPIVOT trips_raw ON trip_distance, fare_amount, extra, tip_amount, tolls_amount, total_amount)
    UNION ALL
    SELECT name, value, length(value)
    FROM (UNPIVOT trips_raw ON tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, remark)
), frequencies AS (SELECT name, value, size, count(*) AS times FROM cells GROUP BY ALL)
SELECT column_name, (SELECT count(*) FROM trips_raw) AS row_count,
    (SELECT count(*) FROM trips_raw) - coalesce(sum(times), 0)::BIGINT AS null_rows,
    coalesce(sum(times) FILTER (size IS NULL), 0)::BIGINT AS non_finite_rows,
    count(size) AS distinct_values, min(size) AS min_value, max(size) AS max_value,
    coalesce(max(times) FILTER (size IS NOT NULL), 0) AS top_rows
FROM (DESCRIBE trips_raw) LEFT JOIN frequencies ON name = column_name
WHERE column_name <> 'row_id'
GROUP BY column_name
