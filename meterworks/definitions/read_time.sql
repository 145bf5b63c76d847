-- A text as a time; null unless it is a real time in one of the two written forms.
CASE
    WHEN regexp_matches($1, '^0000|/0000 ') THEN NULL
    WHEN regexp_full_match($1, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]')
        THEN try_strptime(upper($1), '%m/%d/%Y %I:%M:%S %p')
    WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d[ Tt]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        THEN try_cast(upper($1) AS TIMESTAMP)
END
