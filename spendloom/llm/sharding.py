"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), using only DataFrame operations.

A shard is a bucket of rows that share a hash prefix. A bucket splits on the next bit only if it exceeds the
byte limit. Shard assignment is therefore content-based: new rows can split a shard, but never move a row
between existing shards.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    right,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from spendloom import settings
from spendloom.functions.columns import ColumnOrName, column, or_zero
from spendloom.llm.columns import pack_columns, unpack_columns
from spendloom.scaling.groups import SLICE_COLUMN, OrderedGroups
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint_to_parquet

HASH_BITS = 63

# Use a multi-level directory so that a few deep buckets do not multiply the entries of all the others.
_BITS_PER_LEVEL = 16
_SPARE_BITS = 4

# Metadata key on the ``shard`` column: total text size divided by the byte limit, rounded up.
_FULL_SHARDS = "full_shards"
_MAX_TASKS = 2**17


def assign_shards(
    docs: DataFrame,
    max_bytes: int,
    *,
    keys: Sequence[str] = ("doc_id", "text"),
    text: str = "text",
) -> DataFrame:
    """Add each row's UTF-8 text size (``n_bytes``), its ``shard`` and its bucket ``depth``.

    Shard names are ``s`` followed by the binary hash prefix, e.g. ``s0110``. The hash is computed over ``keys``,
    which may be null. Null text counts as zero bytes, and ``max_bytes`` is inclusive. Rows with equal keys cannot
    be split by hash, so if they exceed the limit together they go to numbered overflow shards, e.g. ``s0110-2``.
    A single text above the limit gets its own shard, which is the only case where a shard exceeds the limit.
    """
    if max_bytes <= 0:
        raise ValueError("The byte limit must be positive.")
    packed = pack_columns(
        docs,
        hash=shiftrightunsigned(xxhash64(*keys), 1),
        n_bytes=or_zero(octet_length(text)).cast("long"),
    )
    hash_stats = packed.groupBy("hash").agg(
        F.sum("n_bytes").alias("bytes"), F.max("n_bytes").alias("longest")
    )
    hash_stats = checkpoint_to_parquet(hash_stats)
    n_full_shards = math.ceil(
        hash_stats.agg(or_zero(F.sum("bytes"))).first()[0] / max_bytes
    )
    bucketed = packed.withColumn("bucket", lit(None))
    has_overflow = False
    for depth, directory in _directory_levels(hash_stats, max_bytes, n_full_shards):
        joined = directory.join(
            bucketed.withColumn("slot", _hash_prefix("hash", HASH_BITS - depth)),
            ["slot"],
            "left",
        )
        bucketed = joined.withColumn("bucket", coalesce("bucket", "entry")).drop(
            "slot", "entry"
        )
        has_overflow = (
            has_overflow
            or not directory.table.filter(_is_oversized("entry", max_bytes)).isEmpty()
        )

    depth = col("bucket.depth")
    shard_name = concat(
        lit("s"), right(lpad(F.bin("bucket.prefix"), HASH_BITS, "0"), depth)
    )
    sharded = bucketed.withColumns({"shard": shard_name, "depth": depth})
    if has_overflow:
        is_oversized = _is_oversized("bucket", max_bytes)
        sharded = sharded.filter(~is_oversized).unionByName(
            _assign_overflow_shards(sharded.filter(is_oversized), max_bytes)
        )
    return unpack_columns(
        sharded.withMetadata("shard", {_FULL_SHARDS: n_full_shards}),
        "n_bytes",
        "shard",
        "depth",
    )


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new directory, one Parquet file per shard, and read it back.

    The task count scales with the shard count, so each task writes only a few shards regardless of shuffle settings.
    """
    n_tasks = sharded.schema["shard"].metadata.get(
        _FULL_SHARDS, settings.get_shuffle_partitions(sharded.sparkSession)
    )
    sharded.repartition(min(max(n_tasks, 1), _MAX_TASKS), "shard").write.partitionBy(
        "shard"
    ).parquet(output_dir)
    return (
        sharded.sparkSession.read.schema(sharded.schema)
        .parquet(output_dir)
        .to(sharded.schema.toNullable())
    )


def _directory_levels(
    hash_stats: DataFrame, max_bytes: int, n_full_shards: int
) -> Iterator[tuple[int, LookupTable]]:
    """Yield ``(depth, directory)`` for each level. Each level covers the slots the previous one left unresolved."""
    min_depth = 0
    depth = n_full_shards.bit_length() + _SPARE_BITS
    while True:
        depth = min(depth, HASH_BITS)
        with_slots = hash_stats.withColumn(
            "slot", _hash_prefix("hash", HASH_BITS - depth)
        )
        directory = LookupTable(
            _build_directory(with_slots, min_depth, depth, max_bytes)
        )
        yield depth, directory
        if directory.table.filter(isnull("entry")).isEmpty():
            return
        hash_stats = checkpoint_to_parquet(
            directory.join(with_slots, ["slot"])
            .filter(isnull("entry"))
            .select(hash_stats.columns)
        )
        min_depth = depth + 1
        depth = depth + _BITS_PER_LEVEL


def _build_directory(
    hash_stats: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each occupied ``slot`` to its bucket ``entry``: the shortest prefix that fits the limit or has one hash."""
    aggregations = [
        F.sum("bytes").alias("bytes"),
        F.sum("hashes").alias("hashes"),
        F.max("longest").alias("longest"),
    ]
    prefixes = (
        hash_stats.withColumn("hashes", lit(1))
        .groupBy("slot")
        .agg(*aggregations)
        .withColumn("depth", explode(sequence(lit(min_depth), lit(depth))))
        .withColumn("prefix", _hash_prefix("slot", depth - col("depth")))
    )
    valid_buckets = (
        prefixes.groupBy("depth", "prefix")
        .agg(*aggregations)
        .filter((col("bytes") <= max_bytes) | (col("hashes") == 1))
        .select(
            "depth",
            "prefix",
            struct("depth", "prefix", "bytes", "longest").alias("entry"),
        )
    )
    candidates = LookupTable(valid_buckets).join(prefixes, ["depth", "prefix"], "left")
    return candidates.groupBy("slot").agg(F.min("entry").alias("entry"))


def _is_oversized(bucket: str, max_bytes: int) -> Column:
    """Check whether a bucket exceeds the limit, excluding buckets whose bytes all come from a single text."""
    return col(f"{bucket}.bytes") > greatest(f"{bucket}.longest", lit(max_bytes))


def _assign_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Split buckets of any size into numbered shards, capping rows per shard based on the bucket's longest text."""
    sort_keys = {
        "content": xxhash64(col("row").cast("string")),
        "number": monotonically_increasing_id(),
    }
    buckets = OrderedGroups(["hash"], list(sort_keys))
    # Checkpoint the generated IDs before partitioning by them, since a retried task could assign different IDs.
    with_sort_keys = checkpoint_to_parquet(df.withColumns(sort_keys))
    ranked = buckets.with_running_sums(buckets.slice_all(with_sort_keys), place=lit(1))
    rows_per_shard = greatest(floor(max_bytes / col("bucket.longest")), lit(1))
    sharded = ranked.withColumn(
        "shard", concat_ws("-", "shard", ceil(col("place") / rows_per_shard))
    )
    return sharded.drop(*sort_keys, SLICE_COLUMN, "place")


def _hash_prefix(hash_col: ColumnOrName, shift: Column | int) -> Column:
    return call_function("shiftright", column(hash_col), lit(shift))
