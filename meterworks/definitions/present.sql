-- A text, or null if it stands for a missing value.
CASE WHEN $1 NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN $1 END
