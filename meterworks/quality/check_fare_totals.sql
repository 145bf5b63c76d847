WITH amounts AS (
    SELECT row_id, {{finite total_amount}} AS total,
        {{finite extra}} AS surcharge, {{finite tip_amount}} AS tip, {{finite tolls_amount}} AS tolls,
        fare_amount + coalesce(surcharge, 0) + coalesce(tip, 0) + coalesce(tolls, 0) AS expected_total
    FROM {{valid_trips trips_raw}}
)
SELECT row_id,
    CASE WHEN total IS NULL THEN 'no_total' WHEN total - expected_total > 0.015 THEN 'overcharged'
        WHEN expected_total - total > 0.015 THEN 'undercharged' END AS finding,
    total AS total_amount, expected_total, (3 - list_count([surcharge, tip, tolls]))::INT AS missing_amounts
FROM amounts
WHERE finding IS NOT NULL
