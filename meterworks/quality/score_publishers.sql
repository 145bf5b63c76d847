WITH records AS {{export_records feed_lines}}, per_file AS (
    SELECT publisher, coalesce(data_rows, 0) AS sent, coalesce(trips, 0) AS valid,
        coalesce(data_rows >= 100 AND len(absent) = 0, false) AS is_accepted
    FROM feed_files
    FULL JOIN {{export_headers feed_lines}} USING (file_id)
    LEFT JOIN (SELECT file_id, count(*) AS trips FROM {{valid_trips records}} GROUP BY ALL) USING (file_id)
)
SELECT publisher, count(*) AS files, count(*) FILTER (NOT is_accepted) AS refused_files,
    sum(sent)::BIGINT AS data_rows, sum(if(is_accepted, valid, 0))::BIGINT AS loaded_trips,
    sum(if(is_accepted, 0, valid))::BIGINT AS lost_trips, loaded_trips / nullif(data_rows, 0) AS yield_share
FROM per_file
GROUP BY publisher
