"""Column expressions for parsing individual CSV lines.

Spark's CSV reader applies one column order to all files in a read, and exposes neither the position nor
the field count of a line. Exports have varying headers and need both, so they are read as text lines
and split with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?)?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
_UNTERMINATED_FIELD = rf'\A"{_QUOTED_TEXT}\z'
_ONLY_WRAPPING_QUOTES = r'\A(?:"[^",]*+"|[^",]*+)(?:,(?:"[^",]*+"|[^",]*+))*+\z'


def _extract_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields.

    Within a quoted field, commas are literal and a doubled quote is an escaped quote; an unterminated quote
    extends to the end of the line. Backslashes, and quotes within an unquoted field, are literal.
    """
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(
            line.rlike(_ONLY_WRAPPING_QUOTES), F.split(F.replace(line, F.lit('"')), ",")
        )
        .otherwise(F.transform(_extract_raw_fields(line), _unquote))
    )


def has_open_quote(line: Column) -> Column:
    """Return whether the line has an unterminated quoted field, which consumes the rest of the line."""
    return line.contains('"') & F.element_at(_extract_raw_fields(line), -1).rlike(
        _UNTERMINATED_FIELD
    )


def header_names(line: Column) -> Column:
    """Parse a header line into lowercase, untrimmed column names, stripping any leading byte order mark."""
    return split_fields(F.lower(F.regexp_replace(line, '\\A("?)\ufeff', "$1")))


def unless_missing(text: Column) -> Column:
    """Return the text, or null if it is one of ``NULL_TOKENS``."""
    return F.when(~text.isin(*NULL_TOKENS), text)
