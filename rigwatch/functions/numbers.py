"""Numeric rules: missing values, KPI rounding, exact sums and means, lenient casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigwatch.functions.columns import as_column, null_of
from rigwatch.functions.time import strip_whitespace

# Decimal used to add doubles exactly and in any order: enough fraction digits for
# every stated or computed KPI value, and 18 integer digits.
EXACT = "decimal(28,10)"
# Decimal of two-decimal (already rounded) KPI values, counted in whole cents.
CENTS = "decimal(18,2)"

# Text that counts as a number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  NaN, Infinity, grouping commas and words do not.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Text that starts with a calendar date, alone or followed by 'T' or a space and a time.
DATE_PREFIX_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)


def nan_to_null(col: Column | str) -> Column:
    """NaN means missing: turn it into NULL so that filters, fills and means skip it."""
    return F.nanvl(as_column(col), null_of("double"))


def round2(col: Column | str) -> Column:
    """Two decimals, halves to even: x*100 rounded to the nearest integer, then /100."""
    return F.rint(as_column(col) * F.lit(100.0)) / F.lit(100.0)


def sum_parts(col: Column | str, kind: str) -> tuple[Column, Column]:
    """The exact sum of the values that fit a decimal type, and the plain sum of all others.

    Infinite and huge values don't fit.  Each sum is null if it has no values; NaN is missing.
    """
    value = nan_to_null(col)
    fitting = value.try_cast(kind)
    return F.sum(fitting), F.sum(F.when(fitting.isNull(), value))


def joined_sum(exact: Column, rest: Column) -> Column:
    """Both sums as one double; null if neither has values."""
    exact = exact.cast("double")
    return F.coalesce(exact + rest, exact, rest)


def exact_sum_double(col: Column | str) -> Column:
    """Sum of doubles with no rounding error and no dependence on row order; 0.0 over no rows.

    Values beyond the exact range, infinite ones among them, are added as doubles.
    """
    return F.coalesce(joined_sum(*sum_parts(col, EXACT)), F.lit(0.0))


def rounded_sum_double(col: Column | str) -> Column:
    """:func:`exact_sum_double` rounded to two decimals with halves to even."""
    exact, rest = sum_parts(col, EXACT)
    return F.coalesce(joined_sum(F.bround(exact, 2), rest), F.lit(0.0))


def exact_mean_double(col: Column | str) -> Column:
    """Unrounded mean: the exact sum divided by the count of non-null values; null over none."""
    return joined_sum(*sum_parts(col, EXACT)) / F.nullif(F.count(nan_to_null(col)), F.lit(0)).cast("double")


def _half_even_ratio(numerator: Column, denominator: Column) -> Column:
    """Integer numerator/denominator (denominator > 0) rounded to an integer, halves to even."""
    q = F.floor(numerator / denominator).cast("decimal(38,0)")
    twice_rest = (numerator - q * denominator) * 2
    up = (twice_rest > denominator) | ((twice_rest == denominator) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(up, q + 1).otherwise(q)


def rounded_mean_double(col: Column | str) -> Column:
    """Mean of two-decimal values rounded to two decimals with halves to even, exactly.

    The sum is kept in whole cents and the rounding is done on integers, so a mean that
    lies exactly on a half-cent is recognised as a tie.  0.0 over no rows.
    """
    exact, rest = sum_parts(col, CENTS)
    count = F.count(nan_to_null(col))
    n = F.nullif(count, F.lit(0)).cast("decimal(38,0)")
    tied = (_half_even_ratio((exact * 100).cast("decimal(38,0)"), n) / F.lit(100)).cast("double")
    return F.coalesce(F.when(rest.isNull(), tied).otherwise(round2(joined_sum(exact, rest) / n.cast("double"))), F.lit(0.0))


def lenient_double(col: Column | str) -> Column:
    """Trimmed text that is a number, as a double; null otherwise."""
    text = strip_whitespace(col)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def lenient_count(col: Column | str) -> Column:
    """Trimmed text that is a number, truncated toward zero to a BIGINT; 0 otherwise."""
    value = lenient_double(col)
    # A double has only 15 to 17 digits, so the text is read as a decimal where it fits.
    exact = F.when(value.isNotNull(), strip_whitespace(col).try_cast("decimal(38,10)"))
    return F.coalesce(exact.try_cast("bigint"), value.try_cast("bigint"), F.lit(0).cast("bigint"))


def lenient_date(col: Column | str) -> Column:
    """Trimmed text that starts with a real YYYY-MM-DD date (optionally with a time) as a DATE."""
    text = strip_whitespace(col)
    day = F.regexp_extract(text, DATE_PREFIX_PATTERN, 1)
    return F.when(text.rlike(DATE_PREFIX_PATTERN), F.try_to_date(day, "yyyy-MM-dd"))
