WITH versions AS (
    SELECT row_id, 0 AS source, false AS is_void, fare_amount, trip_distance, payment_type
    FROM trips_raw
    WHERE row_id IN (SELECT row_id FROM trip_corrections)
    UNION ALL BY NAME
    SELECT DISTINCT *, 1 AS source, change_kind = 'void' AS is_void FROM trip_corrections
)
SELECT row_id, row_number() OVER in_order AS version_no, change_id, changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to, lead(source) OVER in_order IS NULL AS is_current, is_void,
    if(is_void, NULL, fare_amount) AS fare_amount,
    if(is_void, NULL, trip_distance) AS trip_distance,
    if(is_void, NULL, payment_type) AS payment_type
FROM versions
WINDOW in_order AS (PARTITION BY row_id ORDER BY source, changed_at NULLS FIRST, change_id)
