"""Group a vocabulary's spelling variants using finite-state composition (see :mod:`spendloom.llm.word_automata`).

The acceptor is never built on a single machine. It has many initial states, each accepting one logical *partition*:
the words of a given length and those one character shorter. Oversized partitions are split recursively by edit
position. An edit in the first half implies a shared suffix, and one in the second half implies a shared prefix, so the
unchanged half becomes part of the partition key. Every pair of neighbours (words at edit distance 1) is accepted from
exactly one initial state. Spark distributes the partitions across tasks, and each task minimises and composes the
acceptor for its own partitions.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    left,
    lit,
    pmod,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    when,
    xxhash64,
)

from spendloom import settings
from spendloom.functions.columns import ColumnOrName, column
from spendloom.llm.columns import ascii_lower, or_empty
from spendloom.llm.word_automata import Acceptor, OneEditComposition
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint_to_parquet

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"

# The longer word's length, the span containing the edit, and the prefix and suffix around that span.
_PARTITION_KEYS = ("length", "start", "stop", "head", "tail")
_BUNDLES_PER_TASK = 8
_SMALL_PARTITION_SIZE = 1000

# Automata are traversed one character at a time, so very long words are split even in small partitions.
_MAX_CHUNK_LENGTH = 4096


def extract_letter_tokens(text: ColumnOrName) -> Column:
    """Extract all runs of Latin-1 letters, lowercasing only A to Z. Null text gives an empty array."""
    return regexp_extract_all(ascii_lower(or_empty(text)), lit(LETTER_RUN), 0)


class SpellingVariants:
    """Build a vocabulary from word occurrences and find words that differ by a single edit.

    An edit inserts, deletes or substitutes one code point. Each row is weighted by ``times`` (1 by default), and
    weights are summed per word. The vocabulary contains words of at least ``min_length`` code points that occur at
    least ``min_count`` times. Null or empty words and null counts are skipped, words are never truncated for
    comparison, and other columns are ignored.
    """

    def __init__(
        self,
        occurrences: DataFrame,
        *,
        word: str = "word",
        times: ColumnOrName | None = None,
        min_length: int = 5,
        min_count: int = 3,
    ):
        weight = lit(1) if times is None else column(times)
        weighted = occurrences.select(
            col(word).alias("word"), weight.cast("long").alias("n")
        )
        counts = (
            weighted.filter(F.length("word") >= max(min_length, 1))
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        self.vocabulary = checkpoint_to_parquet(
            counts.filter(col("n") >= max(min_count, 1))
        )

    def pairs(self) -> DataFrame:
        """Return each pair of words at edit distance 1 once, as ``word_a`` and ``word_b`` in code point order."""
        pairs = self._per_bundle(_find_one_edit_pairs, "a string, b string")
        return pairs.select(
            least("a", "b").alias("word_a"), greatest("a", "b").alias("word_b")
        )

    def groups(self, ratio: float = 2) -> DataFrame:
        """Return each ``word`` with its preferred spelling (``form``) and canonical spelling (``root``).

        ``form`` is the most frequent neighbour, with ties broken by code point order. It is null unless that
        neighbour is at least ``ratio`` times as frequent as the word. ``root`` is found by following forms
        transitively. ``n`` and ``form_n`` are the counts of the word and its form, and ``n_near`` is the number of
        neighbours. Pairs are never shuffled: tasks emit only a count and a best neighbour for each word.
        """
        if ratio <= 1:
            raise ValueError(
                "The ratio must be above 1, or two words could be each other's form."
            )
        partials = self._per_bundle(
            _summarize_neighbours,
            "word string, n long, n_near long, best string, best_n long",
        )
        best = F.min(
            when(col("n_near") > 0, struct(-col("best_n"), "best", "best_n"))
        ).alias("best")
        form = when(col("best.best_n") >= ratio * col("n"), col("best"))
        words = checkpoint_to_parquet(
            partials.groupBy("word", "n")
            .agg(F.sum("n_near").alias("n_near"), best)
            .select(
                "word",
                "n",
                "n_near",
                form["best"].alias("form"),
                form["best_n"].alias("form_n"),
            )
        )
        resolved = _resolve_root_forms(words).join(words, ["form"], "left")
        return resolved.select(
            "word",
            "form",
            coalesce("root", "form", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )

    def _per_bundle(
        self, bundle_fn: Callable[["_Bundle"], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Hash the partitions into enough bundles to balance the tasks, and apply ``bundle_fn`` to each bundle.

        Partition size is roughly capped by both the number of words per task and ``spark.spendloom.groupRows``.
        """
        spark = self.vocabulary.sparkSession
        max_rows = settings.get_max_group_rows(spark)
        num_tasks = settings.get_shuffle_partitions(spark)
        members, num_rows = _partition_vocabulary(
            self.vocabulary,
            min(self.vocabulary.count() // num_tasks + _SMALL_PARTITION_SIZE, max_rows),
        )
        num_bundles = _BUNDLES_PER_TASK * max(math.ceil(num_rows / max_rows), num_tasks)

        def process_bundle(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from bundle_fn(_Bundle(pa.Table.from_batches(batches)))

        bundled = members.withColumn(
            "bundle", pmod(xxhash64(*_PARTITION_KEYS), lit(num_bundles))
        )
        return bundled.groupBy("bundle").applyInArrow(process_bundle, schema)


def _partition_vocabulary(
    vocabulary: DataFrame, max_words: int
) -> tuple[DataFrame, int]:
    """Assign words to partitions, returning one row per assignment and the total row count.

    A partition has at most ``max_words`` words, unless they differ at a single position, in which case its size is
    bounded by the alphabet.
    """
    length = explode(array(F.length("word"), F.length("word") + 1)).alias("length")
    word_spans = vocabulary.select("word", "n", length).withColumns(
        {"start": lit(0), "stop": col("length")}
    )
    affixes = {
        "head": left("word", "start"),
        "tail": right("word", col("length") - col("stop")),
    }
    width = col("stop") - col("start")
    midpoint = shiftright(col("start") + col("stop"), 1)
    halves = array(
        struct("start", midpoint.alias("stop")), struct(midpoint.alias("start"), "stop")
    )
    next_spans = when(isnotnull("count"), halves).otherwise(
        array(struct("start", "stop"))
    )
    num_rows = 2 * vocabulary.count()
    while True:
        members = word_spans.withColumns(affixes).withColumn(
            "partition", xxhash64(*_PARTITION_KEYS)
        )
        sizes = (
            members.filter(width > 1).groupBy("partition", width.alias("width")).count()
        )
        oversized = LookupTable(
            sizes.filter(
                col("count")
                > when(col("width") > _MAX_CHUNK_LENGTH, 1).otherwise(max_words)
            )
        )
        if not oversized.rows:
            return members.drop("partition"), num_rows
        num_rows += oversized.table.agg(F.sum("count")).first()[0]
        word_spans = oversized.join(members, ["partition"], "left").select(
            "word", "n", "length", inline(next_spans)
        )


class _Bundle:
    """Partitions processed together by one task, each listing the substrings in which its words may differ."""

    def __init__(self, rows: pa.Table):
        words, starts, stops = (
            rows[name].to_pylist() for name in ("word", "start", "stop")
        )
        length_diffs = pc.subtract(rows["length"], pc.utf8_length(rows["word"]))
        # Include one lookahead character to tell whether the span's last character ends a run of equal characters.
        substrings = [
            word[start : stop - length_diff + 1]
            for word, start, stop, length_diff in zip(
                words, starts, stops, length_diffs.to_pylist()
            )
        ]
        rows = rows.append_column("stretch", [substrings]).append_column(
            "shortfall", length_diffs
        )
        self.rows = rows.sort_by(
            [(name, "ascending") for name in (*_PARTITION_KEYS, "stretch")]
        ).combine_chunks()
        self.is_full_length = self.rows["shortfall"].to_numpy() == 0

    def near_rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row index pairs for words at edit distance 1.

        Pairs of two shorter words are skipped because the partitions for their own length cover them.
        """
        rows = self.rows
        key_changes = (
            pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy()
            for name in _PARTITION_KEYS
        )
        partition_ids = np.append(0, np.cumsum(np.logical_or.reduce(list(key_changes))))
        if not len(
            candidates := np.flatnonzero(np.bincount(partition_ids)[partition_ids] > 1)
        ):
            return
        acceptor = Acceptor.of_words(
            partition_ids[candidates], rows["stretch"].take(candidates).to_pylist()
        ).minimised()
        widths = pc.subtract(rows["stop"], rows["start"]).to_numpy()[candidates]
        for longer, other in OneEditComposition(acceptor).accepted_pairs(
            widths[acceptor.first_word]
        ):
            is_full_length = self.is_full_length[candidates[longer]]
            yield candidates[longer[is_full_length]], candidates[other[is_full_length]]


def _find_one_edit_pairs(bundle: _Bundle) -> Iterator[pa.RecordBatch]:
    words = bundle.rows["word"].chunk(0)
    for longer, other in bundle.near_rows():
        yield pa.record_batch({"a": words.take(longer), "b": words.take(other)})


def _summarize_neighbours(bundle: _Bundle) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and most frequent neighbour for each row that has neighbours.

    Each word's first row is always emitted, so words without neighbours are not dropped.
    """
    rows = bundle.rows
    frequency_order = pc.sort_indices(
        rows, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(frequency_order)
    neighbour_counts = np.zeros(len(rows), np.int64)
    best_ranks = np.full(len(rows), len(rows) - 1)
    for pair in bundle.near_rows():
        for word_rows, neighbour_rows in (pair, pair[::-1]):
            np.add.at(neighbour_counts, word_rows, 1)
            np.minimum.at(best_ranks, word_rows, ranks[neighbour_rows])
    best = rows.select(["word", "n"]).take(frequency_order[best_ranks])
    summary = pa.table(
        [rows["word"], rows["n"], neighbour_counts, *best.columns],
        ["word", "n", "n_near", "best", "best_n"],
    )
    is_first = bundle.is_full_length & (rows["start"].to_numpy() == 0)
    yield from summary.filter((neighbour_counts > 0) | is_first).to_batches()


def _resolve_root_forms(words: DataFrame) -> LookupTable:
    """Map each ``form`` that has a form of its own to its ``root``.

    Uses pointer jumping, which doubles the distance covered on each iteration. Chains are short because counts grow
    geometrically along them.
    """
    edges = words.filter(isnotnull("form")).select(
        col("word").alias("form"), col("form").alias("root")
    )
    roots = LookupTable(
        edges.join(words.select("form").distinct(), "form", "left_semi")
    )
    while True:
        current = roots.table.toDF("word", "form")
        next_hop = roots.join(current, ["form"], "left")
        if next_hop.filter(isnotnull("root")).isEmpty():
            return roots
        roots = LookupTable(
            next_hop.select(
                col("word").alias("form"), coalesce("root", "form").alias("root")
            )
        )
