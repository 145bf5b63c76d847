WITH valid AS {{valid_trips trips_raw}}, routes AS (
    SELECT pulocationid, dolocationid,
        list_sort(list(trip_duration_minutes))[(10 * count(*) + 99) // 100] AS free_minutes
    FROM valid
    GROUP BY ALL
    HAVING count(*) >= 5
), periods AS (
    SELECT pulocationid, dolocationid, hour // 4 * 4 AS period_start, count(*) AS trips,
        list_sort(list(trip_duration_minutes))[(50 * count(*) + 99) // 100] AS median_minutes,
        list_sort(list(trip_duration_minutes))[(90 * count(*) + 99) // 100] AS p90_minutes
    FROM valid
    GROUP BY ALL
)
SELECT *, median_minutes / free_minutes AS congestion_index FROM periods JOIN routes USING (pulocationid, dolocationid)
