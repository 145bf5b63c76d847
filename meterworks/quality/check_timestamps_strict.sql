WITH time_columns AS (
    SELECT file_id, unnest(list_intersect(header, ['tpep_pickup_datetime', 'tpep_dropoff_datetime'])) AS column_name
    FROM {{export_headers feed_lines}}
), cells AS (
    SELECT file_id, column_name, line_no, fields[list_position(header, column_name)] AS text,
        CASE WHEN {{present text}} IS NULL THEN 'missing' WHEN {{read_time text}} IS NULL THEN 'bad'
            ELSE 'readable' END AS state
    FROM time_columns LEFT JOIN {{export_rows feed_lines}} USING (file_id)
)
SELECT file_id, column_name,
    count(line_no) FILTER (state = 'readable') AS readable_rows,
    count(line_no) FILTER (state = 'missing') AS missing_rows,
    count(line_no) FILTER (state = 'bad') AS bad_rows,
    min(line_no) FILTER (state = 'bad') AS first_bad_line_no,
    arg_min(text, line_no) FILTER (state = 'bad') AS first_bad_text,
    bad_rows = 0 AS passed
FROM cells
GROUP BY file_id, column_name
