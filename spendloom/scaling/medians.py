"""Exact medians for groups of any size.

Groups of up to ``spark.spendloom.groupRows`` rows are sorted in one task. Larger groups are aggregated to value
counts and ranked in slices, so no single task holds the whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    get,
    lit,
    shiftright,
    sort_array,
    transform,
)

from spendloom.scaling.groups import OrderedGroups, split_by_group_size
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint


def compute_medians(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the keys and ``median`` value of each group. Keys and values must be non-null."""
    small_groups, large_groups = split_by_group_size(
        df.select(*keys, value.alias("value")), keys
    )
    result = _collect_sorted_values(small_groups, keys).select(
        *keys, _sorted_array_median("values").alias("median")
    )
    if large_groups is None:
        return result
    return result.unionByName(
        _compute_sliced_medians(large_groups.withColumn("count", lit(1)), keys)
    )


def compute_medians_and_mad(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Like :func:`compute_medians`, but also return the median absolute deviation (MAD) as ``deviation``."""
    small_groups, large_groups = split_by_group_size(
        df.select(*keys, value.alias("value")), keys
    )
    abs_deviations = transform("values", lambda x: F.abs(x - col("median")))
    result = (
        _collect_sorted_values(small_groups, keys)
        .withColumn("median", _sorted_array_median("values"))
        .withColumn("distances", sort_array(abs_deviations))
        .select(*keys, "median", _sorted_array_median("distances").alias("deviation"))
    )
    if large_groups is None:
        return result
    value_counts = checkpoint(large_groups.groupBy(*keys, "value").count())
    median_lookup = LookupTable(
        _compute_sliced_medians(value_counts, keys).withColumnRenamed(
            "median", "centre"
        )
    )
    deviations_df = median_lookup.join(value_counts, keys).withColumn(
        "value", F.abs(col("value") - col("centre"))
    )
    return result.unionByName(
        _compute_sliced_medians(deviations_df, [*keys, "centre"]).toDF(*result.columns)
    )


def _collect_sorted_values(small_groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    return small_groups.groupBy(*keys).agg(
        sort_array(collect_list("value")).alias("values")
    )


def _sorted_array_median(array_col: str) -> Column:
    size = F.size(array_col)
    return (
        get(array_col, shiftright(size - 1, 1)) + get(array_col, shiftright(size, 1))
    ) / 2


def _compute_sliced_medians(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's median by averaging its one or two middle values, found from cumulative counts."""
    groups = OrderedGroups(keys, ["value"])
    sliced_counts = groups.slice_all(
        value_counts.groupBy(*keys, "value").agg(F.sum("count").alias("count"))
    )
    midpoint_lookup = LookupTable(
        sliced_counts.groupBy(*keys).agg((F.sum("count") / 2).alias("half"))
    )
    ranked_df = midpoint_lookup.join(
        groups.with_running_sums(sliced_counts, reached="count"), keys
    )
    spans_midpoint = col("half").between(col("reached") - col("count"), col("reached"))
    return (
        ranked_df.filter(spans_midpoint)
        .groupBy(*keys)
        .agg(avg("value").alias("median"))
    )
