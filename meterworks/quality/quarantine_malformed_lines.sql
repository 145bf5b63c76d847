WITH data_rows AS {{export_rows feed_lines}}, cells AS (
    SELECT file_id, line_no, place, name, fields[list_position(header, name)] AS text
    FROM (
        SELECT *, unnest(range(6)) AS place,
            unnest(['passenger_count', 'trip_distance', 'pulocationid', 'dolocationid', 'payment_type', 'fare_amount'])
                AS name
        FROM data_rows
    )
), junk AS (
    SELECT file_id, line_no, arg_min(name, place) AS first_bad
    FROM cells
    WHERE {{present text}} IS NOT NULL
        AND if(name IN ('trip_distance', 'fare_amount'), {{read_number text}}, {{read_whole_number text}}) IS NULL
    GROUP BY ALL
)
SELECT file_id, line_no,
    CASE
        WHEN regexp_full_match(line_text, '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),)*"([^"]|"")*') THEN 'open_quote'
        WHEN len(fields) > len(header) THEN 'surplus_fields'
        WHEN len(fields) < len(header) THEN 'short_line'
        WHEN first_bad IS NOT NULL THEN 'bad_number'
    END AS problem,
    if(problem = 'bad_number', first_bad, NULL) AS bad_column,
    len(fields)::INT AS fields, len(header)::INT AS header_fields, line_text
FROM data_rows LEFT JOIN junk USING (file_id, line_no)
WHERE problem IS NOT NULL
