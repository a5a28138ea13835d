"""Numeric parsing and null-safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termtrail.functions.text import strip

_PLAIN_NUMBER = r"[0-9]{1,18}(\.[0-9]+)?\z"
# Capture groups: sign, integer digits, fractional digits, exponent.
_DECIMAL_NUMBER = r"\A([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_BIGINT_DIGITS = 19


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any threshold."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Return whether a double is neither null, NaN nor infinite; never null."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def finite_or_zero(value: Column) -> Column:
    return F.when(is_finite(value), value).otherwise(0.0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, or return 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, avoiding the implicit cast to double in ``/``."""
    return F.call_function("div", dividend, F.lit(divisor))


def is_period(text: Column) -> Column:
    """Return whether the stripped text is 1 to 18 digits with an optional fractional part; never null."""
    return text.isNotNull() & strip(text).rlike(rf"\A{_PLAIN_NUMBER}")


def to_period(text: Column) -> Column:
    """Parse the integer part of a string that passes :func:`is_period`."""
    return F.substring_index(strip(text), ".", 1).try_cast("bigint")


def is_grade(text: Column) -> Column:
    """Return whether the stripped text is a plain decimal number with an optional sign; null for null input."""
    return strip(text).rlike(rf"\A[+-]?{_PLAIN_NUMBER}")


def truncate_to_bigint(text: Column) -> Column:
    """Parse decimal or scientific notation as a bigint, truncating towards zero; null if invalid or out of range.

    The decimal point is shifted within the digit string to avoid floating-point precision loss.
    """
    sign, int_part, frac_part, exponent = (
        F.regexp_extract(text, _DECIMAL_NUMBER, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(int_part, frac_part), F.lit("0"))
    n_int_digits = (
        F.length(digits)
        - F.length(frac_part)
        + F.coalesce(exponent.try_cast("double"), F.lit(0))
    )
    value = F.when((digits == "") | (n_int_digits <= 0), 0).when(
        n_int_digits <= _BIGINT_DIGITS,
        F.concat(sign, F.rpad(digits, n_int_digits.cast("int"), "0")).try_cast(
            "bigint"
        ),
    )
    return F.when(text.rlike(_DECIMAL_NUMBER), value)
