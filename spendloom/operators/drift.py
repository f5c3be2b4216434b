"""Measure distribution drift between new and stored charges.

A source that switches to cents or stops reporting a measure can pass row-level validation but shifts the distributions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from spendloom.functions.columns import or_zero, all_not_null, union_by_name
from spendloom.functions.money import MAX_DOLLARS, mean_dollars, total_cents
from spendloom.scaling.groups import OrderedGroups
from spendloom.scaling.lookup import LookupTable, equi_join

MEASURES = ("cost", "utilization")

_GROUP_KEY = ("resource_category", "measure")
_SIDES = ("stored", "new")


def measure_drift(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return each side's row count, null count and mean, and the ``distance`` between them, per category and measure.

    The distance is the exact Kolmogorov-Smirnov statistic: the maximum absolute difference between the two empirical
    CDFs. It is null if either side has no non-null values. Equal values are aggregated before sorting, and each
    category is sorted in slices, so neither a flat fee nor a large category causes task skew.
    """
    ordered_groups = OrderedGroups(_GROUP_KEY, ["value"])
    counts = ordered_groups.slice_all(_count_values(stored, new))
    totals = LookupTable(
        counts.groupBy(*_GROUP_KEY).agg(
            *(stat for side in _SIDES for stat in _summary(side))
        )
    )

    cumulative_counts = ordered_groups.with_running_sums(
        counts.filter(all_not_null("value")), stored_so_far="stored", new_so_far="new"
    )
    stored_cdf, new_cdf = (
        try_divide(f"{side}_so_far", col(f"{side}_rows") - col(f"{side}_missing"))
        for side in _SIDES
    )
    counts_with_totals = totals.join(cumulative_counts, _GROUP_KEY, null_safe=True)
    distances = counts_with_totals.groupBy(*_GROUP_KEY).agg(
        F.max(F.abs(stored_cdf - new_cdf)).alias("distance")
    )
    stat_columns = (
        f"{side}_{stat}" for stat in ("rows", "missing", "mean") for side in _SIDES
    )
    return equi_join(
        totals.table, distances, _GROUP_KEY, "left", null_safe=True
    ).select(*_GROUP_KEY, *stat_columns, "distance")


def _count_values(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Count ``stored`` and ``new`` rows per category, measure and ``value``, including nulls."""
    labeled_dfs = (
        df.select("resource_category", *MEASURES, lit(side).alias("side"))
        for df, side in zip((stored, new), _SIDES)
    )
    values = union_by_name(labeled_dfs).unpivot(
        ["resource_category", "side"], list(MEASURES), "measure", "value"
    )
    return values.groupBy(*_GROUP_KEY, "value").agg(
        *(count_if(col("side") == side).alias(side) for side in _SIDES)
    )


def _summary(side: str) -> list[Column]:
    """Return the row count, null count and mean aggregates for one side.

    The mean uses an exact sum. Values too large for it are summed as doubles, since they are the drift to report.
    """
    count, value = col(side), col("value")
    null_count = or_zero(F.sum(when(value.isNull(), count)))
    exceeds_limit = F.abs(value) >= MAX_DOLLARS
    non_null_count = F.sum(count) - null_count
    exact_part = mean_dollars(
        or_zero(total_cents(when(~exceeds_limit, value), times=count)), non_null_count
    )
    mean = exact_part + try_divide(
        or_zero(F.sum(when(exceeds_limit, value * count))), non_null_count
    )
    return [
        F.sum(count).alias(f"{side}_rows"),
        null_count.alias(f"{side}_missing"),
        mean.alias(f"{side}_mean"),
    ]
