WITH marked AS (
    SELECT *, coalesce(pickup > lag(pickup) OVER in_zone + INTERVAL 900 SECOND, true) AS opens
    FROM {{valid_trips trips_raw}}
    WINDOW in_zone AS (PARTITION BY pulocationid ORDER BY pickup, row_id)
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trips,
    sum(fare_amount) AS fare_total
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY pulocationid ORDER BY pickup, row_id) AS period FROM marked)
GROUP BY pulocationid, period
