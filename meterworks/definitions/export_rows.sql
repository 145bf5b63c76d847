-- Each data row with its position, its fields and its file's header.
SELECT *, {{split_fields line_text}} AS fields
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no
    FROM $1
    WHERE line_text <> ''
) JOIN {{export_headers $1}} USING (file_id)
WHERE row_no > 0
