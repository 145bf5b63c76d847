"""Numeric parsing and arithmetic expressions that return null instead of raising errors."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_ZERO_FRACTION_PATTERN = r"\A *+[+-]?\d++\.0*+ *+\z"
_BIGINT_DIGITS = 19


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite (Spark orders NaN above infinity)."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse a finite double with optional sign, decimal point, exponent and surrounding spaces; null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_plain_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent; null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse an integer in any notation, such as ``2.0`` or ``1.5e1``. Fractional values are nulled, not truncated."""
    # Spark interprets lambdas instead of generating code for them. Codegen for the rare notations on every column
    # of a wide row would produce a method too large for the JVM to compile, slowing down all rows.
    fallback_value = F.transform(F.array(text), _parse_exact_integer)[0]
    return (
        F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(
            text.rlike(_ZERO_FRACTION_PATTERN),
            F.substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(text.rlike(_DECIMAL_PATTERN), fallback_value)
    )


def _parse_exact_integer(decimal_text: Column) -> Column:
    significant_digits = F.length(
        F.btrim(F.regexp_replace(decimal_text, r"[eE].*|\D", ""), F.lit("0"))
    )
    # decimal(38,19) exactly represents numbers with up to 19 significant digits and a magnitude between 1 and 1e19.
    is_representable = (significant_digits <= _BIGINT_DIGITS) & F.abs(
        decimal_text.try_cast("double")
    ).between(1, 1e19)
    decimal_value = decimal_text.try_cast("decimal(38,19)")
    return F.when(significant_digits == 0, 0).when(
        is_representable,
        F.when(decimal_value % 1 == 0, decimal_value.try_cast("bigint")),
    )


def ceil_fraction(count: Column, fraction: float) -> Column:
    """Compute ``ceil(count * fraction)`` with integer arithmetic. In floating point, 7% of 100 would round up to 8."""
    numerator, denominator = (
        Fraction(fraction).limit_denominator(10**9).as_integer_ratio()
    )

    def div_by_denominator(dividend: Column) -> Column:
        return F.call_function("div", dividend, F.lit(denominator))

    # Divide first so that no product overflows 64 bits.
    return div_by_denominator(count) * numerator + div_by_denominator(
        count % denominator * numerator + (denominator - 1)
    )
