"""Column functions for monetary amounts and ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.functions.text import trim_ws

MONEY = "decimal(38,9)"

PLAIN_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
EXPONENT = r"[eE][+-]?\d++"

# Base for splitting any amount into high and low parts that each fit in a long.
_WORD_BASE = 2**40


def safe_decimal(value: Column) -> Column:
    """Cast a double to ``MONEY`` using its shortest decimal representation.

    Returns null for NaN, infinity or overflow.
    """
    magnitude = F.abs(value)
    return F.when(magnitude < 1e16, value.cast(MONEY)).when(
        magnitude <= 1e29, _shortest_form(value).try_cast(MONEY)
    )


def safe_double(value: Column) -> Column:
    """Return :func:`safe_decimal` as a double, with a fast path when no rounding is needed."""
    is_rounded = F.rint(value * 1000) / 1000 == value
    # Adding zero normalizes -0.0 to 0.0, since decimals have no negative zero.
    rounded = F.when(is_rounded, value + 0.0).otherwise(
        value.cast(MONEY).cast("double")
    )
    return F.when(F.abs(value) < 1e29, rounded)


def _shortest_form(value: Column) -> Column:
    """Return the shortest string that round-trips a large integer-valued double.

    Needed because Java 17 formats 2e23 as 1.99...98e23.
    """
    high = (value / _WORD_BASE).cast("long")
    low = (value % _WORD_BASE).cast("long")
    exact = F.lit(Decimal(_WORD_BASE)) * high + low
    formats = F.lit([f"0.{'#' * (digits - 1)}E0" for digits in (15, 16, 17)])
    candidates = F.transform(
        formats, lambda fmt: F.call_function("format_number", exact, fmt)
    )
    return F.get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == value), 0
    )


def strip_money(text: Column | str, currency: str) -> Column:
    """Strip the currency marker, thousands separators and surrounding whitespace from an amount."""
    return trim_ws(F.replace(F.replace(text, F.lit(currency)), F.lit(",")))


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as ``MONEY``. Return null if invalid or on overflow."""
    # Rounding something like 1e-99999999 as a decimal would take minutes.
    is_negligible = F.abs(text.try_cast("double")) < 1e-10
    return F.when(text.rlike(rf"^{PLAIN_NUMBER}\z"), text.try_cast(MONEY)).when(
        text.rlike(rf"^{PLAIN_NUMBER}{EXPONENT}\z"),
        F.when(is_negligible, F.lit("0")).otherwise(text).try_cast(MONEY),
    )


def money_times(amount: Column, count: Column) -> Column:
    """Multiply an amount by an integer, returning null on overflow.

    At maximum precision Spark rounds the product to six decimal places, so the operands are first
    cast to narrower types where they fit.
    """
    return F.coalesce(
        amount.try_cast("decimal(19,9)") * count.try_cast("decimal(18,0)"),
        amount.try_cast("decimal(18,9)") * count.try_cast("decimal(19,0)"),
        F.try_multiply(amount, count).try_cast(MONEY),
    )


def money_per(amount: Column, count: Column) -> Column:
    """Divide an amount by an integer, rounding half away from zero. A zero count yields null."""
    return F.try_divide(amount, count).cast(MONEY)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
