-- A text as a finite number, or null.
CASE WHEN regexp_full_match($1, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast($1 AS DOUBLE))
    THEN try_cast($1 AS DOUBLE)
END
