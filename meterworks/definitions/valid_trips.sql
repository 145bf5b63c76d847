-- The valid trips of a delivery, with both time columns as times.
SELECT * REPLACE (pickup AS tpep_pickup_datetime, dropoff AS tpep_dropoff_datetime)
FROM {{timed_records $1}}
WHERE is_valid
