"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

The schedule is a sequence of *slots* with a fixed word count. The unit interval is split by the sources' cumulative
targets, and a low-discrepancy sequence generates one point per slot. The slot is assigned to the source whose range
contains that point. Each source's documents are shuffled, concatenated, repeated if needed and split into blocks, and
its n-th slot is joined to its n-th block. Unlike random sampling, this keeps every contiguous range of the schedule
close to the target proportions.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    conv,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    reverse,
    rpad,
    shiftright,
    to_json,
    try_divide,
    xxhash64,
)

from spendloom import settings
from spendloom.functions.columns import (
    ColumnOrName,
    column,
    with_optimizer_barrier,
    or_zero,
)
from spendloom.llm.columns import ROW_COLUMN, fingerprint, pack_columns, unpack_columns
from spendloom.llm.ordering import with_running_sums
from spendloom.scaling.groups import OrderedGroups
from spendloom.scaling.lookup import LookupTable, equi_join
from spendloom.scaling.scratch import checkpoint_to_parquet

MAX_BLOCK_WORDS = 2048
MIN_SLOTS = 2**17

_POINT_BITS = 52
_MIN_CELLS = 2**10

# The golden ratio in fixed point, with 96 fractional bits.
_GOLDEN_RATIO = (math.isqrt(5 << 192) + (1 << 96)) // 2

_MICROSECOND_FORMAT_OPTIONS = dict.fromkeys(
    ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS"
)


def van_der_corput(slot: Column) -> Column:
    """Compute the base-2 van der Corput sequence (0, 1/2, 1/4, 3/4, 1/8, ...) by reversing the bits of ``slot``."""
    return (
        conv(rpad(reverse(F.bin(slot)), _POINT_BITS, "0"), 2, 10).cast("long")
        / 2.0**_POINT_BITS
    )


def golden_ratio(slot: Column) -> Column:
    """Compute ``slot`` times the golden ratio, modulo 1, summing two terms to preserve precision for large indices."""
    low_step, high_step = (
        (_GOLDEN_RATIO << shift) % 2**96 / 2**96 for shift in (0, 20)
    )
    return (slot % 2**20 * low_step + shiftright(slot, 20) * high_step) % 1


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`. ``sources`` holds each ``source`` with its ``source_size`` and ``target``."""

    sources: LookupTable
    slots: int
    block_words: int
    _docs: DataFrame
    _spans: DataFrame

    def documents(self) -> DataFrame:
        """Return the documents with ``size``, ``source_size``, ``target``, ``taken`` and ``first_slot`` columns.

        ``taken`` is a document's word count across all slots. ``first_slot`` is null for unscheduled documents.
        """
        words_taken = F.sum("n_words").alias("taken")
        first_slot = F.min("slot").alias("first_slot")
        doc_usage = LookupTable(
            self._spans.groupBy("number").agg(words_taken, first_slot)
        )
        docs = self.sources.join(
            doc_usage.join(self._docs, ["number"], "left"), ["source"], null_safe=True
        )
        docs = docs.withColumn("taken", or_zero("taken"))
        return unpack_columns(
            docs, "size", "source_size", "target", "taken", "first_slot"
        )

    def schedule(self) -> DataFrame:
        """Return one row per document span in each block, with the block's zero-based ``slot`` in the schedule.

        A span covers ``n_words`` words, starting at ``first_word`` in the document and ``block_offset`` in the block.
        """
        return unpack_columns(
            self._spans.join(self._docs, "number"),
            "slot",
            "block_offset",
            "first_word",
            "n_words",
        )

    def copies(self) -> DataFrame:
        """Return one row per document copy, with its starting ``slot`` and ``block_offset`` and the words ``taken``."""
        start = F.min(col("slot") * self.block_words + col("block_offset"))
        copies = self._spans.groupBy("number", "pass").agg(
            F.min("slot").alias("slot"),
            (start % self.block_words).alias("block_offset"),
            F.sum("n_words").alias("taken"),
        )
        return unpack_columns(
            copies.join(self._docs, "number"), "size", "slot", "block_offset", "taken"
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int | None = None,
    sequence: Callable[[Column], Column] = van_der_corput,
    seed: int = 0,
    source: str = "source",
) -> MixResult:
    """Sample ``share`` times the total word count, in the proportions given by ``weights`` (``source``, ``weight``).

    A source's target is capped at ``max_repeats`` times its size, and the excess is redistributed by weight. Its block
    count depends on ``sequence`` and is within a few blocks of its target; slots beyond its last repeat stay empty.
    ``block_words`` defaults to :data:`MAX_BLOCK_WORDS`, reduced if that would yield fewer than :data:`MIN_SLOTS`
    slots. No document is repeated until all other documents from its source have been sampled.

    Null is treated as a regular source. Duplicate weights are summed, and sources without a positive weight are not
    sampled. A null size counts as 0 and uses no space. Long documents span blocks. Duplicate rows are separate
    documents. The order depends only on the seed and row content, so it is deterministic under any partitioning.
    """
    packed = pack_columns(
        docs, source=col(source), size=greatest(column(size).cast("long"), lit(0))
    )
    sort_key = xxhash64(lit(seed), col(ROW_COLUMN).cast("string"))
    indexed_docs = checkpoint_to_parquet(
        packed.withColumns({"draw": sort_key, "number": monotonically_increasing_id()})
    )

    source_sizes = indexed_docs.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources = LookupTable(_compute_targets(source_sizes, weights, share, max_repeats))
    targets = sources.table.select(
        "source", F.round("target").cast("long").alias("words")
    ).filter(col("words") > 0)
    (total_words,) = targets.agg(or_zero(F.sum("words"))).first()
    block_words = block_words or min(max(total_words // MIN_SLOTS, 1), MAX_BLOCK_WORDS)
    num_slots = -(-total_words // block_words)
    points = docs.sparkSession.range(num_slots).select(
        col("id").alias("slot"), sequence(col("id")).alias("point")
    )
    slots = _rank_slots(
        _assign_sources(points, targets, total_words, max(sources.rows, _MIN_CELLS))
    )

    slot_counts = sources.join(
        slots.groupBy("source").count(), ["source"], null_safe=True
    )
    word_budget = least(col("count") * block_words, col("source_size") * max_repeats)
    docs_with_budget = LookupTable(slot_counts.withColumn("words", word_budget)).join(
        indexed_docs.drop(ROW_COLUMN), ["source"], null_safe=True
    )
    spans = equi_join(
        _block_spans(docs_with_budget, block_words),
        slots,
        ["source", "block"],
        "inner",
        null_safe=True,
    )
    return MixResult(
        sources, num_slots, block_words, indexed_docs, spans.drop("source")
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    *,
    source: str = "source",
    **options,
) -> DataFrame:
    """Return whole, unmodified documents, one row per scheduled copy, ordered by start position in the schedule.

    A copy truncated by its source's last block is included if at least half of it is scheduled. Otherwise this behaves
    like :func:`mix_sources`, which receives only each row's fingerprint, source and size; full rows are shuffled once,
    to their output partitions. When written as Parquet, the result keeps schedule order across and within files.
    """
    packed = pack_columns(docs, source=col(source), size=column(size))
    packed = packed.withColumn(
        "key", fingerprint(to_json(ROW_COLUMN, _MICROSECOND_FORMAT_OPTIONS))
    )
    metadata = checkpoint_to_parquet(packed.drop(ROW_COLUMN))
    mix = mix_sources(metadata, weights, "size", **options)
    positions = LookupTable(
        mix.copies()
        .filter(2 * col("taken") >= col("size"))
        .select("key", "slot", "block_offset")
    )

    packed = packed.select("key", ROW_COLUMN)
    duplicate_keys = LookupTable(
        metadata.groupBy("key").count().filter(col("count") > 1)
    )
    if duplicate_keys.rows:
        deduplicated = duplicate_keys.join(packed, ["key"], "left_semi").dropDuplicates(
            ["key"]
        )
        packed = duplicate_keys.join(packed, ["key"], "left_anti").union(deduplicated)
    num_partitions = settings.get_shuffle_partitions(docs.sparkSession)
    partition_id = _div(col("slot") * num_partitions, max(mix.slots, 1)).cast("int")
    return unpack_columns(
        positions.join(packed, ["key"])
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("slot", "block_offset")
    )


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], *, source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select(col(source).alias("source")).distinct()
    ranked = with_running_sums(sources, [asc_nulls_last("source")], rank=lit(1))
    cycle_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select("source", get(lit(list(cycle)), cycle_index).alias("weight"))


def _compute_targets(
    source_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a common scale factor, limited to its cap.

    With sources sorted by saturation order, assuming that a prefix is capped gives a candidate scale for the rest.
    No candidate exceeds the true scale and one equals it, so the maximum is correct.
    """
    positive_weights = (
        weights.groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
        .filter(col("weight") > 0)
    )
    sources = checkpoint_to_parquet(
        equi_join(source_sizes, positive_weights, ["source"], "left", null_safe=True)
    )
    cap = col("source_size") * max_repeats
    total_size, total_weight = sources.agg(
        or_zero(F.sum("source_size")), or_zero(F.sum("weight"))
    ).first()
    running_totals = with_running_sums(
        sources.filter(isnotnull("weight")),
        [cap / col("weight"), "source"],
        caps=cap,
        weights=col("weight"),
    )
    candidate_scale = try_divide(
        share * total_size - (col("caps") - cap),
        total_weight - col("weights") + col("weight"),
    )
    (scale,) = running_totals.agg(or_zero(F.max(candidate_scale))).first()
    return sources.select(
        "source", "source_size", least(or_zero("weight") * scale, cap).alias("target")
    )


def _assign_sources(
    points: DataFrame, targets: DataFrame, total_words: int, num_bins: int
) -> DataFrame:
    """Assign each ``slot`` to the ``source`` whose cumulative ``words`` range contains ``point * total_words``.

    The range join uses about ``num_bins`` bins, so each point is compared with two sources on average.
    """
    bin_size = total_words // num_bins + 1
    ranges = with_running_sums(targets, ["source"], stop=col("words"))
    ranges = ranges.select(
        "source", (col("stop") - col("words")).alias("start"), "stop"
    )
    covered_bins = F.sequence(
        _div(col("start"), bin_size), _div(col("stop") - 1, bin_size)
    )
    word_offset = least(floor(col("point") * total_words), lit(total_words - 1)).alias(
        "word"
    )
    binned_points = with_optimizer_barrier(
        points.select("slot", word_offset)
    ).withColumn("cell", _div(col("word"), bin_size))
    in_range = (col("start") <= col("word")) & (col("word") < col("stop"))
    binned_ranges = LookupTable(ranges.withColumn("cell", explode(covered_bins)))
    return binned_ranges.join(binned_points, ["cell"], also=in_range).select(
        "slot", "source"
    )


def _rank_slots(slots: DataFrame) -> DataFrame:
    """Add ``block``, each slot's zero-based rank within its source, without sending a whole source to one task."""
    by_source = OrderedGroups(["source"], ["slot"])
    ranked = by_source.with_running_sums(by_source.slice_all(slots), turn=lit(1))
    return ranked.select("slot", "source", (col("turn") - 1).alias("block"))


def _block_spans(docs: DataFrame, block_words: int) -> DataFrame:
    """Return each document's span in each ``block`` of its source's first ``words`` words, reshuffling every pass."""
    passes = (
        docs.filter((col("size") > 0) & (col("words") > 0))
        .withColumn(
            "pass", explode(F.sequence(lit(1), _ceil_div("words", col("source_size"))))
        )
        .select(
            "source",
            "pass",
            xxhash64("draw", "pass").alias("draw"),
            "number",
            "size",
            "words",
        )
    )
    by_source = OrderedGroups(["source"], ["pass", "draw", "number"])
    doc_offsets = by_source.with_running_sums(by_source.slice_all(passes), end="size")
    start = col("end") - col("size")
    stop = least("end", "words")
    blocks = F.sequence(_div(start, block_words), _div(stop - 1, block_words))
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    return (
        doc_offsets.filter(start < stop)
        .withColumn("block", explode(blocks))
        .select(
            "source",
            "block",
            "number",
            "pass",
            (span_start - block_start).alias("block_offset"),
            (span_start - start).alias("first_word"),
            (least(stop, block_start + block_words) - span_start).alias("n_words"),
        )
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ceil_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide and round up. Requires ``dividend > -divisor``."""
    return _div(column(dividend) + divisor - 1, divisor)
