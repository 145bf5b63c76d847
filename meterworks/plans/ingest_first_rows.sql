SELECT file_id, row_no, line_text, least(data_rows, 1000) AS raw_row_count
FROM {{export_rows feed_lines}}
WHERE row_no <= 1000 AND data_rows >= 100
