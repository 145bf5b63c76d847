WITH records AS {{timed_records trips_raw}}, routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trips,
        list_sort(list(trip_distance))[(count(*) + 1) // 2] AS filled_distance
    FROM records
    WHERE is_valid
    GROUP BY ALL
)
SELECT row_id, coalesce(trips, 0) AS donors, filled_distance,
    filled_distance / (trip_duration_minutes / 60) AS speed_mph,
    coalesce(filled_distance / (trip_duration_minutes / 60) <= 80, false) AS rescued
FROM records LEFT JOIN routes USING (pulocationid, dolocationid)
WHERE coalesce(isnan(trip_distance) OR trip_distance = 0, true) AND fare_ok AND zones_ok AND trip_duration_minutes >= 1
