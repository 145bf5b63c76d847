WITH versions AS (
    SELECT *, 0 AS since FROM trips_raw
    UNION ALL BY NAME
    SELECT *, if(changed_at < TIMESTAMP '2018-03-01', 1, 2) AS since FROM trip_corrections
), in_force AS (
    SELECT * FROM (SELECT *, unnest(range(since, 3))::INT AS refresh_no FROM versions)
    QUALIFY row_number() OVER (
        PARTITION BY refresh_no, row_id ORDER BY changed_at DESC NULLS LAST, change_id DESC NULLS LAST
    ) = 1
)
SELECT refresh_no, pickup::DATE AS pickup_date, pulocationid, count(*) AS trips, sum(fare_amount) AS fare_total,
    max(fare_amount) AS max_fare, count(DISTINCT dolocationid) AS destinations
FROM {{valid_trips in_force}}
WHERE change_kind IS DISTINCT FROM 'void'
GROUP BY ALL
