-- The unquoted fields of a CSV line.
[
    CASE WHEN written LIKE '"%'
        THEN replace(regexp_extract(written, '^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
            || regexp_extract(written, '^"((?:[^"]|"")*)"?(.*)', 2)
        ELSE written
    END
    FOR written IN regexp_extract_all(',' || $1, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
]
