SELECT pulocationid, dolocationid, count(*) AS estimated_trips, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM {{valid_trips trips_raw}}
GROUP BY pulocationid, dolocationid
QUALIFY 500 * estimated_trips >= total_trips
