WITH named AS (
    SELECT file_id, column_name, list_position(header, column_name) AS column_no
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM {{export_headers feed_lines}})
    WHERE column_name <> ''
), cells AS (
    SELECT named.*, line_no, fields[column_no] AS field, {{present field}} AS text
    FROM named LEFT JOIN {{export_rows feed_lines}} USING (file_id)
)
SELECT file_id, column_name, column_no,
    CASE count(text)
        WHEN 0 THEN 'empty'
        WHEN count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, ' *[+-]?\d+ *')) THEN 'bigint'
        WHEN count(*) FILTER ({{read_number text}} IS NOT NULL OR text IN ('inf', '-inf')) THEN 'double'
        WHEN count({{read_time text}}) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS filled_rows,
    count(line_no) - count(text) AS missing_rows
FROM cells
GROUP BY file_id, column_name, column_no
