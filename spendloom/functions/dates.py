"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    day,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    quarter,
    timestamp_add,
    trunc,
    weekday,
    year,
)

from spendloom.functions.columns import ColumnOrName, column

SATURDAY = 5

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def month_start(date: ColumnOrName = "date") -> Column:
    """Truncate a date to the first day of its month. Cheaper to group by than a formatted string."""
    return trunc(date, "month")


def year_month(date: ColumnOrName = "date") -> Column:
    """Format a date as year and month, such as ``2024-03``."""
    return date_format(date, "yyyy-MM")


def is_weekend(date: ColumnOrName = "date") -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(date) >= SATURDAY


def quarter_label(date: ColumnOrName = "date") -> Column:
    """Format a date's quarter as ``Q1`` to ``Q4``, without the year."""
    return concat(lit("Q"), quarter(date).cast("string"))


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour. ``date_trunc`` would convert it using the session time zone."""
    zero = lit(0)
    return make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), zero, zero)


def ntz_to_micros(ts: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since the Unix epoch."""
    return call_function("div", column(ts) - expr(_EPOCH), expr(_MICROSECOND))


def ntz_from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a ``TIMESTAMP_NTZ``. Inverse of :func:`ntz_to_micros`."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))
