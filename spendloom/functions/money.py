"""Exact money arithmetic.

Costs are stored in dollars as doubles, but a floating-point sum depends on the order of its terms and therefore on
partitioning. All sums here are computed in integer cents and returned as 38-digit decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    nullifzero,
    rint,
    signum,
    try_divide,
    when,
)

from spendloom.functions.columns import ColumnOrName, column, or_zero

WIDE_INTEGER = "decimal(38,0)"

# Reports can sum and compare any number of charges below this dollar amount.
MAX_DOLLARS = 1e20

# Cent amounts are summed as two 64-bit parts: the quotient and remainder of division by this value.
HIGH_UNIT = 2**40


def cents_as_double(amount: ColumnOrName = "cost") -> Column:
    """Convert a dollar amount of any magnitude to whole cents, as a double."""
    return rint(column(amount) * 100)


def cents(amount: ColumnOrName = "cost") -> Column:
    """Convert a dollar amount to whole cents, as a 38-digit decimal. For sums, :func:`total_cents` is faster."""
    return to_wide_integer(cents_as_double(amount))


def split_high_low(value: ColumnOrName) -> tuple[Column, Column]:
    """Split an integer into the 64-bit quotient and remainder of division by :data:`HIGH_UNIT`."""
    number = column(value)
    low = when(F.abs(number) < HIGH_UNIT, number).otherwise(number % HIGH_UNIT)
    return ((number - low) / HIGH_UNIT).cast("long"), low.cast("long")


def _split_double_high_low(value: Column) -> tuple[Column, Column]:
    """Split a double like :func:`split_high_low`, with no branch or modulo, as scaling by a power of two is exact."""
    high = (value * (1 / HIGH_UNIT)).cast("long")
    return high, (value - high * float(HIGH_UNIT)).cast("long")


def to_wide_integer(value: ColumnOrName) -> Column:
    """Convert an integer-valued double to an exact decimal. A cast would keep only its shortest round-trip digits."""
    high, low = _split_double_high_low(column(value))
    return when(high == 0, low).otherwise(high.cast(WIDE_INTEGER) * HIGH_UNIT + low)


def total_cents(
    amount: ColumnOrName = "cost", *, times: Column | None = None
) -> Column:
    """Aggregate: sum dollar amounts exactly in cents, optionally weighted by ``times``; null if all are null.

    Decimal arithmetic is slow, so it is used only once per group, to combine the sums of the high and low parts.
    """
    high, low = (
        F.sum(part if times is None else part * times)
        for part in _split_double_high_low(cents_as_double(amount))
    )
    return when(high == 0, low).otherwise(high.cast(WIDE_INTEGER) * HIGH_UNIT + low)


def cents_to_dollars(amount: ColumnOrName) -> Column:
    """Convert cents to dollars, as a double."""
    return column(amount).cast("double") / 100


def cents_to_dollars_or_zero(amount: ColumnOrName) -> Column:
    """Convert cents to dollars, as a double, treating null (such as an empty sum) as 0."""
    return cents_to_dollars(or_zero(amount))


def mean_dollars(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the mean in dollars from a total in cents. Uses a single division so that equal means compare equal."""
    return try_divide(column(total).cast("double"), column(count) * 100)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null if ``total`` is zero."""
    return normalize_negative_zero(try_divide(column(part) * 100.0, total))


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Compute the exact percentage of two integers to two decimals, half away from zero; null if ``total`` is 0."""
    return (
        rounded_quotient(column(part).cast(WIDE_INTEGER) * 10_000, total).cast("double")
        / 100
    )


def rounded_quotient(
    dividend: ColumnOrName, divisor: ColumnOrName, *, half_even: bool = False
) -> Column:
    """Divide two integers and round to the nearest integer; null if the divisor is zero.

    Ties round away from zero, or to even with ``half_even``. No floating point is used, so ties are detected exactly.
    """
    abs_dividend = F.abs(column(dividend).cast(WIDE_INTEGER))
    abs_divisor = nullifzero(F.abs(column(divisor).cast(WIDE_INTEGER)))
    numerator = abs_dividend * 2 + abs_divisor
    denominator = abs_divisor * 2
    wide_quotient = ((numerator - numerator % denominator) / denominator).cast(
        WIDE_INTEGER
    )
    nearest = when(
        numerator < 2**62, call_function("div", numerator, denominator)
    ).otherwise(wide_quotient)
    if half_even:
        nearest = nearest - when(
            (abs_dividend % abs_divisor) * 2 == abs_divisor, nearest % 2
        ).otherwise(0)
    return (
        when((column(dividend) < 0) != (column(divisor) < 0), -1).otherwise(1) * nearest
    )


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round a double to two decimals: multiply by 100, round half away from zero and divide by 100.

    Spark's ``round(x, 2)`` rounds the double's decimal representation instead, so 1.005 would become
    1.01 even though the stored value is below the midpoint. It is also several times slower.
    """
    scaled = column(amount) * 100
    nearest = rint(scaled)
    rounded = when(
        F.abs(scaled - nearest) == 0.5, scaled + signum(scaled) * 0.5
    ).otherwise(nearest)
    return normalize_negative_zero(rounded / 100)


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0, leaving all other doubles unchanged."""
    return value + 0.0
