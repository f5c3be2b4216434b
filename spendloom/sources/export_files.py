"""Line-based readers for directories of CSV exports.

Files are read as plain text, which Spark splits by byte range into *blocks*, so a single large export is processed
in parallel like any other input. Each line is then joined to its file's header.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from spendloom import settings
from spendloom.functions.columns import with_optimizer_barrier, or_zero
from spendloom.functions.csv_fields import null_if_missing, parse_header, split_fields
from spendloom.scaling.groups import running_total_window
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint, temporary_table
from spendloom.sources.file_stream import build_file_stream_reader


def read_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files in the directory recursively, returning each ``line`` with its ``source`` and ``block``."""
    return _with_file_metadata(
        spark.read.option("recursiveFileLookup", True).text(str(input_dir))
    )


def stream_text(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like :func:`read_text`, but stream files as they arrive in the directory."""
    reader = build_file_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return _with_file_metadata(reader.text(str(input_dir)))


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        col("_metadata.file_path").alias("source"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


class ExportFiles:
    """The lines of a set of CSV files. An initial scan extracts their ``headers`` without caching the contents.

    The files must not change until they have been parsed.
    """

    def __init__(self, text: DataFrame):
        self._lines = text.withColumn("row_id", monotonically_increasing_id())
        # Including collect_set makes Spark use hash aggregation, which avoids sorting the text to find first lines.
        block_stats = checkpoint(
            self._lines.withColumn("task", spark_partition_id())
            .groupBy("source", "block")
            .agg(
                count("*").alias("lines"),
                collect_set("task").alias("task"),
                min_by("line", "row_id").alias("line"),
            )
        )
        self.headers = block_stats.filter(col("block") == 0).select(
            "source", parse_header("line").alias("header")
        )
        if _is_skewed(block_stats):
            self._lines = self._lines.repartition(
                settings.get_shuffle_partitions(text.sparkSession), "row_id"
            )

    def parsed(
        self, parser: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> AbstractContextManager[DataFrame]:
        """Apply ``parser`` to the lines and headers, materializing the result for the duration of a ``with`` block.

        ``parser`` must return one row per line and retain that line's columns.
        """
        return temporary_table(parser(self._lines, self.headers))


def with_line_numbers(subset_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Add the per-file ``line_no`` to a subset of the rows from :meth:`ExportFiles.parsed`, dropping header rows.

    A file may belong to a multipart export that repeats the header in each part. If it is in a directory named
    ``first_line=<number>``, its records are numbered starting from that number.
    """
    last_line_no = F.sum("lines").over(running_total_window(["source"], "block"))
    block_offsets = LookupTable(
        parsed_df.groupBy("source", "block")
        .agg(count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .select(
            "source",
            "block",
            (col("last_id") - last_line_no + 2).alias("first_record"),
            coalesce(_extract_partition_value("first_line"), lit(2)).alias(
                "first_line"
            ),
        )
    )
    other_cols = (
        name for name in subset_df.columns if name not in ("source", "block", "row_id")
    )
    return (
        block_offsets.join(subset_df, ["source", "block"])
        .filter(col("row_id") >= col("first_record"))
        .select(
            "source",
            (col("row_id") - col("first_record") + col("first_line")).alias("line_no"),
            *other_cols,
        )
    )


def _is_skewed(block_stats: DataFrame) -> bool:
    """Return whether one task read a disproportionate number of lines, as happens with a large compressed file."""
    spark = block_stats.sparkSession
    lines_per_task = block_stats.groupBy("task").agg(F.sum("lines").alias("lines"))
    max_lines, total_lines = lines_per_task.agg(
        or_zero(F.max("lines")), or_zero(F.sum("lines"))
    ).first()
    return max_lines > max(
        2 * total_lines / spark.sparkContext.defaultParallelism,
        settings.get_max_group_rows(spark),
    )


def parse_archived_headers(archived_lines: DataFrame) -> DataFrame:
    """Return each ``file_id`` with its ``header``: the column names in line 1, or null if it is empty or malformed."""
    return archived_lines.filter(col("line_no") == 1).select(
        "file_id", parse_header("line").alias("header")
    )


def map_fields_by_header(
    lines: DataFrame, file_headers: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Map each line's fields to ``names`` using its file's header. The join key is ``file_headers``' first column.

    ``values`` holds the raw string for each of ``names``, or null if missing. ``lacking`` is the first name
    missing from the header. ``malformed`` flags invalid quoting or an incorrect field count.
    ``like_header`` flags header lines, with rare false positives.
    """
    file_key = file_headers.columns[0]
    required_names = lit(list(names)).cast("array<string>")
    layouts_df = file_headers.select(
        file_key,
        array_size("header").alias("width"),
        xxhash64("header").alias("header_hash"),
        transform(
            required_names, lambda name: array_position("header", name).cast("int") - 1
        ).alias("positions"),
        first_missing_column(required_names).alias("lacking"),
    )
    joined_df = LookupTable(layouts_df).join(lines, [file_key], "left")
    values = (
        null_if_missing(get("fields", get("positions", index)))
        for index in range(len(names))
    )
    return with_optimizer_barrier(
        joined_df.withColumn("fields", split_fields("line"))
    ).select(
        *lines.columns,
        array(*values).cast("array<string>").alias("values"),
        when(isnull("positions"), get(required_names, 0))
        .otherwise(col("lacking"))
        .alias("lacking"),
        coalesce(array_size("fields") != col("width"), lit(True)).alias("malformed"),
        (
            (xxhash64("fields") == col("header_hash"))
            | col("line").startswith("\ufeff")
        ).alias("like_header"),
    )


def first_missing_column(required_names: Column) -> Column:
    """Return the first name in the array that is missing from the row's ``header``, or null if all are present."""
    return get(array_except(required_names, coalesce("header", array())), 0)


def extract_delivery_id() -> Column:
    """Extract the delivery ID from the ``file_id=<number>`` directory in the source path, or null if absent.

    Each such directory is one delivery, containing one or more CSV files that each have a header.
    """
    return _extract_partition_value("file_id")


def _extract_partition_value(partition_key: str) -> Column:
    return regexp_extract("source", rf"/{partition_key}=(-?\d+)/", 1).try_cast("long")


def fingerprint(spark: SparkSession, input_dir: str) -> str:
    """Return a directory fingerprint that changes when a file is added, removed or rewritten. Reads metadata only."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(input_dir))
    )
    digest = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    return files_df.agg(concat_ws("-", count("*"), digest)).first()[0]
