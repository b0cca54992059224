"""Sums, ratios and rounding that are deterministic regardless of row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum for a group, or 0 if it has no non-null amounts."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def to_cents(amount: Column) -> Column:
    """Convert a document's amount from a double to integer cents, so that sums are exact."""
    return F.rint(amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null on division by zero."""
    return F.try_divide(_to_double(numerator), _to_double(denominator))


def percentage(part: Column | str, total: Column | str) -> Column:
    return ratio(_to_double(part) * 100, total)


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Divide an exact numeric by a positive integer, as ``decimal(precision, scale)``. Division by zero yields null.

    Ties round away from zero. Uses a single integer division to avoid double rounding: dividing and then
    rounding could turn a quotient just below the midpoint into a tie.
    """
    divisor = F.when(denominator > 0, denominator.cast("decimal(32,0)"))
    scaled = numerator * F.lit(2 * 10**scale).cast(f"decimal({scale + 1},0)")
    quotient = F.call_function(
        "div",
        F.when(numerator < 0, scaled - divisor).otherwise(scaled + divisor),
        divisor * 2,
    )
    return (quotient.cast("decimal(20,0)") / 10**scale).cast(
        f"decimal({precision},{scale})"
    )


def rounded_mean(value: Column | str, precision: int, scale: int = 2) -> Column:
    """Return the mean of a decimal or integer column for a group, without double rounding."""
    return rounded_ratio(F.sum(value), F.count(value), precision, scale)


def rounded_mean_of_ratios(
    total_col: str, count_col: str, precision: int, scale: int = 2
) -> Column:
    """Return the unweighted mean of per-row ``total_col / count_col``, rounded once. A zero count gives a ratio of 0.

    Ratios have 16 decimal places. Casting their sum to 8 places removes the error from repeating decimals, so
    values such as thirds that add up to an exact midpoint are rounded as a tie.
    """
    row_ratio = F.try_divide(
        F.col(total_col).cast("decimal(24,2)"), F.col(count_col).cast("decimal(13,0)")
    )
    return rounded_ratio(
        F.sum(F.coalesce(row_ratio, F.lit(0))).cast("decimal(30,8)"),
        F.count("*"),
        precision,
        scale,
    )


def _to_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
