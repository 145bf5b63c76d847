SELECT payment_type, count(*) AS source_rows, count(*) FILTER (NOT is_valid) AS dropped_rows,
    coalesce(sum(fare_amount) FILTER (is_valid), 0) AS valid_fare,
    count(*) FILTER (is_valid) AS loaded_rows, valid_fare AS loaded_fare, bool_or(is_valid) AS in_dimension
FROM {{timed_records trips_raw}}
GROUP BY payment_type
