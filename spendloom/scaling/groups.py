"""Window calculations over groups that may be too large for one task.

A window sends each group to a single task. To handle skew, a large group is first split into *slices*:
contiguous ranges in the group's sort order. Windows then run per slice, and values needed from other
slices are joined in from a table with one row per slice boundary.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
)

from spendloom import settings
from spendloom.functions.columns import ColumnOrName, column, or_zero
from spendloom.scaling.lookup import LookupTable, equi_join
from spendloom.scaling.scratch import checkpoint

SLICE_COLUMN = "_slice"
_UNSLICED_ID = -1
_SLOTS_PER_PARTITION = 16


def top_n_per_group(
    df: DataFrame, n: int, order_by: Sequence[Column], by: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies a rank filter on both sides of the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def running_total_window(by: Sequence[str], *order_by: ColumnOrName) -> WindowSpec:
    """Return a running total window spec, for groups whose size is known to be bounded."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def date_streak_id(by: Sequence[str]) -> Column:
    """Return an ID shared by consecutive dates (gaps and islands). Requires one row per group and ``date``."""
    return unix_date("date") - F.row_number().over(
        Window.partitionBy(*by).orderBy("date")
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups within ``spark.spendloom.groupRows`` and larger groups (``None`` if there are none).

    Groups are counted by a hash of their keys to reduce shuffle size. A hash collision can only
    misclassify a small group as large.
    """
    hashed_df = df.withColumn("_group", xxhash64(*keys))
    exceeds_limit = col("count") > settings.get_max_group_rows(df.sparkSession)
    large_groups = LookupTable(
        hashed_df.groupBy("_group").count().filter(exceeds_limit).select("_group")
    )
    if not large_groups.rows:
        return df, None
    return (
        large_groups.join(hashed_df, ["_group"], "left_anti").drop("_group"),
        large_groups.join(hashed_df, ["_group"], "left_semi").drop("_group"),
    )


def apply_with_single_shuffle(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    *,
    coalesce: bool = True,
) -> DataFrame:
    """Apply a chain of aggregations and windows whose grouping columns all include ``keys``.

    Repartitioning by the keys once up front avoids a shuffle per operation, but would send a hot key to one
    task without partial aggregation. Rows are therefore counted in a fixed number of hash buckets, and those
    in skewed buckets skip the repartition. With ``coalesce=False``, Spark does not coalesce partitions by
    shuffle size, which is a poor estimate of the memory that very narrow rows need.
    """
    spark = df.sparkSession
    num_partitions = settings.get_shuffle_partitions(spark)
    bucket = pmod(xxhash64(*keys), lit(num_partitions * _SLOTS_PER_PARTITION))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    skew_threshold = max(
        sum(bucket_counts.values()) / num_partitions, settings.get_max_group_rows(spark)
    )
    repartition_args = keys if coalesce else (num_partitions, *keys)
    if not (
        skewed_buckets := [
            bucket_id
            for bucket_id, count in bucket_counts.items()
            if count > skew_threshold
        ]
    ):
        return transform(df.repartition(*repartition_args))
    return transform(
        df.filter(~bucket.isin(skewed_buckets)).repartition(*repartition_args)
    ).unionByName(transform(df.filter(bucket.isin(skewed_buckets))))


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations partitioned by ``keys`` and sorted by ``order``, which must have no ties.

    Call ``slice_all`` or ``slice_large`` first, then add columns with the ``with_*`` methods.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]

    def slice_all(self, df: DataFrame) -> DataFrame:
        """Range-partition rows into evenly sized slices. Range bounds are sampled, so the result is checkpointed."""
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        return checkpoint(partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id()))

    def slice_large(self, df: DataFrame) -> DataFrame:
        """Slice only the groups that are too large for one task, leaving the others unsliced."""
        small_df, large_df = split_by_group_size(df, self.keys)
        unsliced_df = small_df.withColumn(SLICE_COLUMN, lit(_UNSLICED_ID))
        return (
            unsliced_df
            if large_df is None
            else unsliced_df.unionByName(self.slice_all(large_df))
        )

    def with_running_sums(
        self, sliced_df: DataFrame, **values: ColumnOrName
    ) -> DataFrame:
        """Add a column per keyword with the group's running sum through the current row. Values must be non-null."""
        slice_totals_df = self._per_slice(
            sliced_df, *(F.sum(value).alias(name) for name, value in values.items())
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in values)
        )
        slice_window = running_total_window([*self.keys, SLICE_COLUMN], *self.order)
        partial_sums_df = sliced_df.withColumns(
            {name: F.sum(value).over(slice_window) for name, value in values.items()}
        )
        return (
            self._with_carry(
                partial_sums_df,
                slice_totals_df,
                when(F.count("*").over(preceding_window) > 0, offsets),
            )
            .withColumns(
                {name: col(name) + or_zero(col("_carry")[name]) for name in values}
            )
            .drop("_carry")
        )

    def with_previous(
        self, sliced_df: DataFrame, name: str, value: ColumnOrName
    ) -> DataFrame:
        """Add the lag of a non-null ``value`` within each group. ``order`` must consist of column names."""
        return self._with_neighbour(sliced_df, name, column(value), lag, max_by)

    def with_next(
        self, sliced_df: DataFrame, name: str, value: ColumnOrName
    ) -> DataFrame:
        """Add the lead of a non-null ``value`` within each group. ``order`` must consist of column names."""
        return self._with_neighbour(sliced_df, name, column(value), lead, min_by)

    def _with_neighbour(
        self,
        sliced_df: DataFrame,
        name: str,
        value: Column,
        offset_fn: Callable[..., Column],
        boundary_agg: Callable[..., Column],
    ) -> DataFrame:
        boundaries_df = self._per_slice(
            sliced_df, boundary_agg(value, struct(*self.order)).alias("edge")
        )
        cross_slice_value = offset_fn("edge").over(
            Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        )
        in_slice_value = offset_fn(value).over(
            Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)
        )
        return (
            self._with_carry(
                sliced_df.withColumn(name, in_slice_value),
                boundaries_df,
                cross_slice_value,
            )
            .withColumn(name, F.coalesce(name, "_carry"))
            .drop("_carry")
        )

    def _per_slice(self, sliced_df: DataFrame, *aggregates: Column) -> DataFrame:
        return (
            sliced_df.filter(col(SLICE_COLUMN) != _UNSLICED_ID)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*aggregates)
        )

    def _with_carry(
        self, df: DataFrame, per_slice_df: DataFrame, carry: Column
    ) -> DataFrame:
        """Join in the value carried across each slice boundary.

        Each boundary splits at most one group, which bounds the size of the broadcast.
        """
        carry_df = per_slice_df.select(
            *self.keys, SLICE_COLUMN, carry.alias("_carry")
        ).filter(col("_carry").isNotNull())
        return equi_join(
            df, broadcast(carry_df), [*self.keys, SLICE_COLUMN], "left", null_safe=True
        )
