SELECT file_id, len(content) - 1 AS data_rows, min(file_id) OVER same AS original_file_id,
    count(*) OVER same AS copies, original_file_id <> file_id AS is_repeat
FROM (SELECT file_id, list(line_text ORDER BY line_no) AS content FROM feed_lines WHERE line_text <> '' GROUP BY ALL)
WINDOW same AS (PARTITION BY content)
