"""Size thresholds that can be overridden in the Spark configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.spendloom.broadcastBytes"
GROUP_ROWS = "spark.spendloom.groupRows"

_defaults_in_use: list[tuple[SparkSession, str]] = []
_defaults_lock = threading.Lock()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured, uncompressed size of a broadcast table, in bytes.

    Return 0 if Spark's automatic broadcast joins are disabled, which disables the library's size-based ones too.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group in a single task. Larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def defaults(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. Each is unset when the last thread using it exits."""
    with _defaults_lock:
        keys = [
            key
            for key in options
            if (spark, key) in _defaults_in_use or spark.conf.get(key, None) is None
        ]
        for key in keys:
            spark.conf.set(key, options[key])
            _defaults_in_use.append((spark, key))
    try:
        yield
    finally:
        with _defaults_lock:
            for key in keys:
                _defaults_in_use.remove((spark, key))
                if (spark, key) not in _defaults_in_use:
                    spark.conf.unset(key)
