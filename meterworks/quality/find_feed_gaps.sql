WITH later AS {{timed_records trips_next}}, gaps AS (
    SELECT lag(pickup) OVER (ORDER BY pickup) AS gap_start, pickup AS gap_end
    FROM {{timed_records trips_raw}}
    WHERE year(pickup) = 2018
    QUALIFY date_diff('microsecond', gap_start, gap_end) > 3600e6
)
SELECT gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 1e6 / 60 AS gap_minutes,
    (SELECT count(*) FROM later WHERE pickup > gap_start AND pickup < gap_end) AS late_records
FROM gaps
