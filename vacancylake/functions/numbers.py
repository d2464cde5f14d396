"""Exact arithmetic for salaries and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plausible range for yearly pay. Amounts outside it are treated as hourly or daily rates, or as invalid.
YEARLY_PAY = (10_000, 500_000)

# Maps each pay period to its plausible amount range and the number of periods in a working year.
RATES = {"hour": ((8, 149), 1_650), "day": ((150, 2_000), 220), "year": (YEARLY_PAY, 1)}


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def salary_midpoint() -> Column:
    """Return the midpoint of ``salary_min`` and ``salary_max``, truncated toward zero."""
    return _integer_divide(
        F.col("salary_min").cast("bigint") + F.col("salary_max"), F.lit(2)
    )


def annualize_pay(amount: Column) -> Column:
    """Annualize an hourly, daily or yearly amount. Return null if it is outside every range in ``RATES``."""
    return F.coalesce(
        *(
            F.when(amount.between(*bounds), amount * periods)
            for bounds, periods in RATES.values()
        )
    )


def decimal_sum(column: str) -> Column:
    """Sum 32-bit values as decimals, since a group with billions of rows can overflow a 64-bit sum."""
    return F.sum(F.col(column).cast("decimal(18,0)"))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` rounded half away from zero. The denominator must be positive.

    Integer arithmetic avoids floating-point errors when rounding ties.
    """
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    return _integer_divide(numerator * 2 + rounding_offset, denominator * 2)


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded half up to two decimal places."""
    return rounded_ratio(part.cast("decimal(20,0)") * 10_000, total) / 100.0


def nonzero_int(number_text: Column) -> Column:
    """Parse a string as an int, rounding half away from zero; null if zero, invalid or outside the 32-bit range."""
    return F.nullif(number_text.try_cast("decimal(38,0)").try_cast("int"), F.lit(0))
