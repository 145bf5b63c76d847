SELECT hour, is_weekend, trips,
    speeds[(10 * trips + 99) // 100] AS speed_p10,
    speeds[(50 * trips + 99) // 100] AS speed_p50,
    speeds[(90 * trips + 99) // 100] AS speed_p90,
    durations[(50 * trips + 99) // 100] AS minutes_p50,
    durations[(90 * trips + 99) // 100] AS minutes_p90
FROM (
    SELECT hour, is_weekend, count(*) AS trips, list_sort(list(speed_mph)) AS speeds,
        list_sort(list(trip_duration_minutes)) AS durations
    FROM {{valid_trips trips_raw}}
    GROUP BY ALL
)
