"""Many-to-one lookup joins that handle large lookup tables and skewed join keys.

Baselines, event calendars and file headers all grow with the data, so none can be broadcast without a size check.
However, Spark cannot estimate an aggregate's size and shuffles the large side before that size is known.
It also does not split a skewed partition when the other side comes directly from an aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from spendloom import settings
from spendloom.functions.columns import all_of, or_zero
from spendloom.scaling.scratch import checkpoint


class LookupTable:
    """A checkpointed table that selects its join strategy based on its measured size.

    Up to ``spark.spendloom.broadcastBytes``, it is broadcast and the other side is never shuffled.
    Above that, both sides are shuffled and adaptive query execution splits skewed partitions.
    """

    def __init__(self, table: DataFrame):
        observation = Observation()
        size_metrics = count("*").alias("rows"), or_zero(
            F.sum(_estimate_row_bytes(table))
        ).alias("bytes")
        self.table = checkpoint(table.observe(observation, *size_metrics))
        self.rows: int = observation.get["rows"]
        self._bytes: int = observation.get["bytes"]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self._bytes <= settings.get_broadcast_threshold(self.table.sparkSession)

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        null_safe: bool = False,
        also: Column | None = None,
    ) -> DataFrame:
        """Join ``df`` to this table using :func:`equi_join`. ``how`` is inner, left, left_semi or left_anti."""
        return equi_join(
            df,
            self.table.hint(self._strategy()),
            on,
            how,
            null_safe=null_safe,
            also=also,
        )

    def _strategy(self) -> str:
        """Return the join hint, preferring a broadcast join.

        Otherwise, if a partition fits in memory, use a shuffle hash join to avoid sorting the large side.
        """
        if self.fits_broadcast:
            return "broadcast"
        spark = self.table.sparkSession
        bytes_per_partition = self._bytes / settings.get_shuffle_partitions(spark)
        return (
            "shuffle_hash"
            if bytes_per_partition <= settings.get_broadcast_threshold(spark)
            else "merge"
        )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    null_safe: bool,
    also: Column | None = None,
) -> DataFrame:
    """Perform an optionally null-safe equi-join, preserving the left side's join keys and column order.

    ``also`` is an additional join condition.
    """
    right_aliases = {key: f"_right_{key}" for key in on}
    key_pairs = ((col(key), col(alias)) for key, alias in right_aliases.items())
    condition = all_of(
        lhs.eqNullSafe(rhs) if null_safe else lhs == rhs for lhs, rhs in key_pairs
    )
    if also is not None:
        condition &= also
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's in-memory size: eight bytes per field, plus the contents of variable-length fields."""
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    content_sizes = [
        or_zero(octet_length(col(field.name).cast("string")))
        for field in table.schema
        if isinstance(field.dataType, variable_length_types)
    ]
    return sum(content_sizes, lit(8 * (len(table.columns) + 1)))
