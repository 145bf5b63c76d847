WITH versions AS (
    SELECT *, false AS is_new FROM trips_raw WHERE row_id IN (SELECT row_id FROM trip_corrections)
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM {{corrected_records trips_raw}} WHERE change_id IS NOT NULL
)
SELECT pickup::DATE AS pickup_date, count(*) FILTER (NOT is_new) AS trips_out, count(*) FILTER (is_new) AS trips_in,
    sum(if(is_new, 0, fare_amount)) AS fare_out, sum(if(is_new, fare_amount, 0)) AS fare_in
FROM {{valid_trips versions}}
GROUP BY ALL
