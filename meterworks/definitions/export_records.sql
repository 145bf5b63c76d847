-- The data rows as meter records: numbers typed, times still text, and row_id in source order.
SELECT file_id, row_no, header, absent, data_rows,
    row_number() OVER (ORDER BY file_id, row_no) AS row_id,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    {{read_whole_number passengers}} AS passenger_count,
    {{read_number distance}} AS trip_distance,
    {{read_whole_number origin}} AS pulocationid,
    {{read_whole_number destination}} AS dolocationid,
    {{read_whole_number payment}} AS payment_type,
    {{read_number fare}} AS fare_amount
FROM (
    SELECT *,
        fields[list_position(header, 'tpep_pickup_datetime')] AS tpep_pickup_datetime,
        fields[list_position(header, 'tpep_dropoff_datetime')] AS tpep_dropoff_datetime,
        fields[list_position(header, 'passenger_count')] AS passengers,
        fields[list_position(header, 'trip_distance')] AS distance,
        fields[list_position(header, 'pulocationid')] AS origin,
        fields[list_position(header, 'dolocationid')] AS destination,
        fields[list_position(header, 'payment_type')] AS payment,
        fields[list_position(header, 'fare_amount')] AS fare
    FROM {{export_rows $1}}
)
