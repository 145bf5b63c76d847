WITH trips AS {{valid_trips trips_raw}}, pickups AS (
    SELECT pulocationid AS zone, pickup AS moment, min(row_id) AS next_row_id FROM trips GROUP BY ALL
)
SELECT row_id, dolocationid, next_row_id, date_diff('microsecond', dropoff, moment) / 1e6 AS wait_seconds
FROM trips ASOF LEFT JOIN pickups ON zone = dolocationid AND dropoff <= moment
