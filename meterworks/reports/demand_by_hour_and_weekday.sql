WITH valid AS {{valid_trips trips_raw}}, grid AS (
    SELECT weekday, hour, count(row_id) AS trips, avg(fare_amount) AS mean_fare
    FROM (SELECT (cell // 24)::INT AS weekday, (cell % 24)::INT AS hour FROM range(168) _(cell))
    LEFT JOIN valid USING (weekday, hour)
    GROUP BY ALL
)
SELECT weekday AS pickup_day_of_week, hour AS pickup_hour, trips, coalesce(seen, 0) AS dates,
    trips / seen AS trips_per_date, mean_fare,
    (rank() OVER (PARTITION BY weekday ORDER BY trips DESC))::INT AS hour_rank
FROM grid LEFT JOIN (SELECT weekday, count(DISTINCT pickup::DATE) AS seen FROM valid GROUP BY ALL) USING (weekday)
