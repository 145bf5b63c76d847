-- A text as a whole number, or null.
CASE WHEN {{read_number $1}} % 1 = 0 THEN try_cast(trim($1) AS BIGINT) END
