WITH records AS {{timed_records trips_raw}}, trips AS (SELECT * FROM records WHERE is_valid)
SELECT 'raw' AS output_name, count(*) AS row_count, NULL::DOUBLE AS fare_total, 1 AS written_by_run FROM records
UNION ALL SELECT 'clean', count(*), sum(fare_amount), 1 FROM records WHERE is_clean
UNION ALL SELECT 'transformed', count(*), sum(fare_amount), 1 FROM trips
UNION ALL SELECT 'dim_time', count(*), NULL, 2 FROM (SELECT DISTINCT hour, day, is_weekend FROM trips)
UNION ALL SELECT 'dim_payment', count(*), NULL, 2 FROM (SELECT DISTINCT payment_type FROM trips)
UNION ALL SELECT 'fact_trips', count(*), sum(fare_amount), 2 FROM trips
