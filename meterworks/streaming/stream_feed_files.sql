WITH accepted AS (SELECT * FROM {{export_records feed_lines}} WHERE data_rows >= 100 AND len(absent) = 0)
SELECT file_id,
    CASE WHEN data_rows < 100 THEN 'too_few_rows' WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'loaded' END
        AS status,
    data_rows, count(fare_amount) AS loaded_trips, coalesce(sum(fare_amount), 0) AS fare_total
FROM {{export_headers feed_lines}}
LEFT JOIN (SELECT file_id, fare_amount FROM {{valid_trips accepted}}) USING (file_id)
GROUP BY ALL
