-- A number, or null for NaN and either infinity.
CASE WHEN isfinite($1) THEN $1 END
