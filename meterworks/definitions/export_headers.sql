-- Each export's header names and number of data rows.
SELECT file_id, data_rows, {{split_fields header_line}} AS header,
    list_sort([
        name FOR name IN [
            'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
            'pulocationid', 'dolocationid', 'payment_type', 'fare_amount'
        ] IF NOT list_contains(header, name)
    ]) AS absent
FROM (
    SELECT file_id, count(*) - 1 AS data_rows, lower(ltrim(arg_min(line_text, line_no), chr(65279))) AS header_line
    FROM $1
    WHERE line_text <> ''
    GROUP BY file_id
)
