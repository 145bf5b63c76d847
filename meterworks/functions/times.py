"""Wall-clock timestamp expressions. Meters record no time zone, so none of these depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two supported timestamp formats: 2018-03-09 21:05:00.25 and 3/9/2018 9:05:00 PM.
_ISO_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ Tt]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_AM_PM_PATTERN = (
    r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) ((?:0?[1-9]|1[0-2]):\d\d:\d\d) [AaPp][Mm]\z"
)


def parse_time(text: Column) -> Column:
    """Parse a timestamp in either supported format; return null for other formats or invalid dates.

    This is the most expensive step in most jobs, so the string is rearranged into ISO order and cast
    directly, which takes a third less time than parsing with a format pattern.
    """
    raw_bytes = text.cast("binary")

    def slice_bytes(start: int, length: int) -> Column:
        return F.substring(raw_bytes, start, length)

    # Fast path: 90% of records are zero-padded, as in 03/09/2018 09:05:00 PM, and need no regex.
    year = slice_bytes(7, 4)
    hour = slice_bytes(-11, 2)
    am_pm = slice_bytes(-2, 1)
    has_separators = (
        (slice_bytes(3, 1) == b"/")
        & (slice_bytes(6, 1) == b"/")
        & (slice_bytes(11, 1) == b" ")
    )
    is_padded = (
        has_separators
        & slice_bytes(20, 4).isin(b" AM", b" PM")
        & hour.between(b"01", b"12")
        & (year != b"0000")
    )
    # The cast validates digits and colons; appending ".0" stops it from parsing a stray letter as a time zone.
    iso_bytes = F.concat(
        year,
        F.lit(b"-"),
        slice_bytes(1, 2),
        F.lit(b"-"),
        slice_bytes(4, 2),
        slice_bytes(11, 9),
        F.lit(b".0"),
    )

    iso_text = (
        F.when(is_padded, iso_bytes.cast("string"))
        .when(text.rlike(_ISO_PATTERN), F.replace(text, F.lit("t"), F.lit("T")))
        .when(
            text.rlike(_AM_PM_PATTERN),
            F.regexp_replace(text, _AM_PM_PATTERN, "$3-$1-$2 $4"),
        )
    )
    am_pm_offset = (
        F.when(am_pm.isin(b"P", b"p") & (hour != b"12"), F.expr("INTERVAL '12' HOUR"))
        .when(am_pm.isin(b"A", b"a") & (hour == b"12"), F.expr("INTERVAL '-12' HOUR"))
        .otherwise(F.expr("INTERVAL '0' HOUR"))
    )
    return iso_text.try_cast("timestamp_ntz") + am_pm_offset


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed difference in fractional seconds, unaffected by daylight saving time."""
    return (end - start).cast("decimal(18,6)").cast("double")


def microseconds(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds, which are much cheaper to add and subtract."""
    since_epoch = timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return (since_epoch.cast("decimal(18,6)") * 1_000_000).cast("bigint")


def start_of_day(day: Column) -> Column:
    return day.cast("date").cast("timestamp_ntz")


def time_bucket_start(timestamp: Column, minutes: int = 60) -> Column:
    """Floor a timestamp to the start of its bucket. Buckets are ``minutes`` long and restart at midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    return start_of_day(timestamp) + F.make_dt_interval(
        mins=minute_of_day - minute_of_day % minutes
    )


def is_weekend(timestamp: Column) -> Column:
    """Return true for Saturday and Sunday, and false for other days and null timestamps."""
    return F.coalesce(F.weekday(timestamp) >= 5, F.lit(False))
