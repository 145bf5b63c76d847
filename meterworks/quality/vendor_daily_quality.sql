SELECT *, rejected / records AS reject_rate, sum(rejected) OVER vendor / sum(records) OVER vendor AS vendor_rate,
    pickup_date IS NOT NULL AND records >= 10
        AND rejected * sum(records) OVER vendor > 2 * records * sum(rejected) OVER vendor AS alert
FROM (
    SELECT vendorid, pickup::DATE AS pickup_date, count(*) AS records, count(*) FILTER (NOT is_valid) AS rejected
    FROM {{timed_records trips_raw}}
    GROUP BY ALL
)
WINDOW vendor AS (PARTITION BY vendorid)
