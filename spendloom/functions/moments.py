"""Standard deviations and z-scores of cent amounts, derived from exact integer sums.

Count, sum and sum of squares can be added and subtracted in any order without rounding error, so scores are
deterministic across clusters, and scores for a subset of a group can be computed from running totals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    sqrt,
    try_add,
    try_divide,
    try_multiply,
    when,
)

from spendloom.functions.columns import ColumnOrName, column
from spendloom.functions.money import (
    HIGH_UNIT,
    WIDE_INTEGER,
    split_high_low,
    round_to_cents,
)

# Results within this factor of a boundary count as equal to it, to absorb floating-point error after the exact sums.
BOUNDARY_TOLERANCE_FACTOR = 1 + 2e-15

# Below this limit, a sum of squares fits in 38 digits and each underlying amount fits in 64 bits.
EXACT_SQUARES_LIMIT = 1e37

# Standard column names for the sums passed to :func:`sample_stddev`, in argument order.
MOMENT_COLUMNS = ("count", "total", "squares", "high_squares")


def square(amount: ColumnOrName) -> Column:
    """Return the exact square of an integer; null if it overflows 38 digits."""
    decimal_amount = column(amount).try_cast("decimal(19,0)")
    return decimal_amount * decimal_amount


def square_parts(amount: ColumnOrName) -> dict[str, Column]:
    """Decompose the square of an integer into ``squares + HIGH_UNIT * high_squares``.

    Sums of the two parts stay exact beyond 38 digits, so a very large charge can be subtracted without precision loss.
    """
    high, low = (part.cast(WIDE_INTEGER) for part in split_high_low(amount))
    fits_low_part = F.abs(amount) < HIGH_UNIT
    return {
        "squares": when(fits_low_part, square(column(amount).cast("long"))).otherwise(
            low * low
        ),
        "high_squares": when(fits_low_part, 0).otherwise(
            high * (high * HIGH_UNIT + low * 2)
        ),
    }


def sample_stddev(
    count: ColumnOrName,
    total: ColumnOrName,
    squares: ColumnOrName,
    high_squares: ColumnOrName | None = None,
) -> Column:
    """Compute the sample standard deviation: exactly 0 for identical values, null for a single value.

    Pass either the full sum of squares or the sums of the two :func:`square_parts`.
    """
    n = column(count).cast("double")
    approx_squares = column(squares).cast("double")
    if high_squares is not None:
        approx_squares += column(high_squares).cast("double") * HIGH_UNIT
        squares = try_add(squares, try_multiply(high_squares, lit(HIGH_UNIT)))
    exact_numerator = try_multiply(column(count).cast(WIDE_INTEGER), squares) - square(
        total
    )
    approx_numerator = n * approx_squares - F.pow(total, 2)
    numerator = greatest(
        coalesce(exact_numerator.cast("double"), approx_numerator), lit(0.0)
    )
    return sqrt(try_divide(numerator, n * (n - 1)))


def z_score(
    amount: ColumnOrName, count: ColumnOrName, total: ColumnOrName, stddev: ColumnOrName
) -> Column:
    """Compute the z-score of an amount; null if the standard deviation is 0 or null."""
    n = column(count).cast("double")
    return try_divide(n * column(amount) - column(total), n * column(stddev))


def exceeds(value: ColumnOrName, threshold: Column | float) -> Column:
    """Check whether a computed value exceeds a positive threshold by more than floating-point error."""
    return column(value) > threshold * BOUNDARY_TOLERANCE_FACTOR


def round_with_tolerance(value: ColumnOrName) -> Column:
    """Round to two decimals, half away from zero, treating values within floating-point error of a tie as ties."""
    return round_to_cents(column(value) * BOUNDARY_TOLERANCE_FACTOR)
