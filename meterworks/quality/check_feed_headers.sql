WITH series AS (
    SELECT file_id, publisher, absent, header,
        if(publisher IS NULL, NULL, lag(file_id) OVER in_order) AS previous_file_id,
        if(publisher IS NULL, NULL, lag(header) OVER in_order) AS earlier
    FROM {{export_headers feed_lines}} LEFT JOIN feed_files USING (file_id)
    WINDOW in_order AS (PARTITION BY publisher ORDER BY published_at NULLS FIRST, file_id)
), changes AS (
    SELECT *,
        list_sort(list_distinct([name FOR name IN header IF name <> '' AND name NOT IN earlier])) AS gained,
        list_sort(list_distinct([name FOR name IN earlier IF name <> '' AND name NOT IN header])) AS lost
    FROM series
)
SELECT file_id, publisher, len(absent) = 0 AS loadable,
    coalesce(array_to_string(absent, ','), '') AS missing_columns, previous_file_id,
    if(earlier IS NULL, NULL, coalesce(array_to_string(gained, ','), '')) AS added_columns,
    if(earlier IS NULL, NULL, coalesce(array_to_string(lost, ','), '')) AS removed_columns
FROM changes
