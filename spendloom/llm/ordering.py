"""Global running sums and row numbers, computed without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    spark_partition_id,
)

from spendloom.functions.columns import ColumnOrName
from spendloom.llm.columns import pack_columns, unpack_columns
from spendloom.scaling.groups import OrderedGroups
from spendloom.scaling.lookup import LookupTable


def with_running_sums(
    df: DataFrame, order_by: Sequence[ColumnOrName], **values: Column
) -> DataFrame:
    """Add a global running sum column for each named expression in ``values``, including the current row."""
    global_order = OrderedGroups([], order_by)
    return global_order.with_running_sums(global_order.slice_all(df), **values)


def with_stored_position(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row index to a DataFrame read from files, ordered by file and then by position in the file."""
    split_cols = {
        "file": input_file_name(),
        "start": input_file_block_start(),
        "task": spark_partition_id(),
    }
    packed = pack_columns(df, **split_cols, id=monotonically_increasing_id())
    split_stats = packed.groupBy(*split_cols).agg(
        count("*").alias("rows"), F.max("id").alias("last_id")
    )
    running_counts = with_running_sums(
        split_stats, [length("file"), *split_cols], end=col("rows")
    )
    offsets = LookupTable(
        running_counts.select(
            *split_cols, (col("end") - 1 - col("last_id")).alias("shift")
        )
    )
    return unpack_columns(
        offsets.join(packed, list(split_cols), "left").withColumn(
            output_col, col("id") + col("shift")
        ),
        output_col,
    )
