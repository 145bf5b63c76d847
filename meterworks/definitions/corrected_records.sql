-- A delivery's records after each trip's latest correction.
WITH winners AS (
    SELECT * FROM trip_corrections
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT row_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pulocationid,
    dolocationid, payment_type, fare_amount, change_id, origin
FROM (
    SELECT *, 'original' AS origin FROM $1 WHERE row_id NOT IN (SELECT row_id FROM winners)
    UNION ALL BY NAME
    SELECT *, if(row_id IN (SELECT row_id FROM $1), 'updated', 'inserted') AS origin
    FROM winners
    WHERE change_kind <> 'void'
)
