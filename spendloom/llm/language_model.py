"""Score texts with a maximum-entropy language model trained on the corpus itself.

Counts are exact, and the model (see :mod:`spendloom.llm.maxent`) uses the full vocabulary for contexts and targets.
It has two parts. The *head* predicts classes and common words; its size is bounded, and it is broadcast to every task.
Rare-word counts and weights grow with the corpus and stay in tables (see :mod:`spendloom.llm.rare_shards`).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from spendloom import settings
from spendloom.functions.columns import or_zero
from spendloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    iter_text_slices,
)
from spendloom.llm.columns import pack_columns, unpack_columns, drop_packed_column
from spendloom.llm.maxent import (
    MaxEnt,
    Scorer,
    contexts,
    build_histories,
    lag_values,
    token_keys,
)
from spendloom.llm.rare_shards import PAYLOAD_SCHEMA, RareShards, Sharding
from spendloom.llm.tasks import (
    broadcast_with_classes,
    tree_reduce_chunks,
    configure_arrow_batch_size,
    map_text_batches,
)
from spendloom.llm.word_tree import NUM_SUFFIXES, SMOOTHING, WIDTH, CommonWordTree
from spendloom.scaling.scratch import checkpoint_to_parquet

_SLICES_PER_COUNT_BATCH = 32

# Log-scale buckets per doubling of the token count, which keeps the histogram to about a thousand rows.
_LEVELS_PER_DOUBLING = 16

_STRIPE_ROWS = 2**13


@dataclass
class Head:
    """The top of the word tree (classes and common words) and its weights."""

    tree: CommonWordTree
    maxent: MaxEnt
    _scorer: Scorer | None = None

    @property
    def scorer(self) -> Scorer:
        """The scorer for the final weights, built lazily once per worker."""
        self._scorer = self._scorer or Scorer(self.maxent.weights)
        return self._scorer

    def contexts(
        self, history: np.ndarray, word_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return all feature hashes for the tokens, given their word IDs and the length of each text."""
        return contexts(history, *lag_values(self.tree.classes[word_ids], lengths, 1))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, as returned by :func:`train_language_model`."""

    train_tokens: int
    distinct_tokens: int
    head: Head
    rare: RareShards


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    steps: int = 2,
    common_words: int = 2**18,
    table_bits: int = 19,
    shard_tokens: int = 2**18,
) -> LanguageModel:
    """Count all tokens in the documents and train on them for one epoch.

    Tokens are the words, ASCII-lowercased, plus one end token per text; a null text has only the end token. Rows are
    not deduplicated, and an empty input gives an untrained model.

    The head has at most ``common_words`` words and ``2**table_bits`` rows of weights. In each of the ``steps``, every
    task runs gradient descent on its partition of a subset of the texts, and the tasks' weights are averaged. Weights
    therefore depend slightly on the partitioning; counts do not. All other words are split into shards of about
    ``shard_tokens`` occurrences. None is a hot key, as each accounts for at most about one token in ``common_words``.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    texts = docs.select(col(text).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
    counts = checkpoint_to_parquet(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    train_tokens, distinct_tokens, max_rare_count = _compute_vocabulary_stats(
        counts, common_words
    )
    is_rare = col("count") <= max_rare_count

    rare_counts = np.zeros(NUM_SUFFIXES, np.int64)
    for suffix, count in (
        counts.filter(is_rare)
        .groupBy(pmod("token", lit(NUM_SUFFIXES)))
        .sum("count")
        .collect()
    ):
        rare_counts[suffix] = count
    sharding = Sharding.fitting(
        rare_counts, shard_tokens, settings.get_shuffle_partitions(spark)
    )
    common = (
        column.to_numpy()
        for column in counts.filter(~is_rare).toArrow().sort_by("token").columns
    )
    head = Head(
        CommonWordTree(*common, rare_counts, sharding.class_bits), MaxEnt(table_bits)
    )

    step_tokens = train_tokens // max(steps, 1)
    num_tasks = _choose_task_count(
        step_tokens, head.maxent, spark.sparkContext.defaultParallelism
    )
    for step in range(steps):
        _average_parameters(
            head, texts.filter(pmod(xxhash64("text"), lit(steps)) == step), num_tasks
        )
        head.maxent.tokens += step_tokens // num_tasks

    tree = broadcast_with_classes(spark, head.tree)
    payloads = texts.mapInArrow(
        partial(_emit_rare_token_payloads, tree, sharding), PAYLOAD_SCHEMA
    )
    rare_shards = RareShards.train(sharding, counts.filter(is_rare), payloads)
    tree.destroy()
    return LanguageModel(train_tokens, distinct_tokens, head, rare_shards)


def score_texts(
    docs: DataFrame, model: LanguageModel, *, text: str = "text", keep_text: bool = True
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text, regardless of length: ``base_score`` under smoothed unigram
    frequencies, ``score`` under the model. A null or empty text is one end token. Out-of-vocabulary words get the
    smoothing count, so scores are finite even for a model trained on no documents. Duplicate rows are each scored. If
    ``keep_text`` is false, the text column is dropped from the result, and no text is stored or shuffled.
    """
    packed = pack_columns(docs, text=col(text))
    if not keep_text:
        packed = drop_packed_column(packed, text)
    score_fn = partial(
        _score_head,
        broadcast_with_classes(docs.sparkSession, model.head),
        model.rare.sharding,
    )
    schema = f"n_tokens long, n_known long, base_score double, score double, parcels array<struct<{PAYLOAD_SCHEMA}>>"
    # Row IDs are consecutive within a partition, so a payload can reference its texts by offset from the first.
    head_scores = map_text_batches(packed, "text", score_fn, schema).withColumn(
        "number", monotonically_increasing_id()
    )
    head_scores = checkpoint_to_parquet(head_scores.drop("text"))

    rare_scores = model.rare.scores(head_scores.select("number", inline("parcels")))
    totals = {
        name: col(name) + or_zero(col("rare")[name])
        for name in ("n_known", "base_score", "score")
    }
    totals["base_score"] -= col("n_tokens") * math.log10(
        model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)
    )
    joined = head_scores.drop("parcels").join(
        rare_scores.select("number", struct("*").alias("rare")), "number", "left"
    )
    return unpack_columns(joined.withColumns(totals), "n_tokens", *totals)


def _tokenize_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        token_keys(texts)
        for batch in batches
        for texts in iter_text_slices(batch["text"])
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = _tokenize_slices(batches)
    while keys := [
        slice_keys for slice_keys, _ in islice(slices, _SLICES_PER_COUNT_BATCH)
    ]:
        yield pa.record_batch(
            list(np.unique(np.concatenate(keys), return_counts=True)),
            ["token", "count"],
        )


def _compute_vocabulary_stats(
    counts: DataFrame, common_words: int
) -> tuple[int, int, int]:
    """Return the token total, the vocabulary size, and a count threshold that at most ``common_words`` words exceed."""
    bucket = floor(log2("count") * _LEVELS_PER_DOUBLING)
    histogram = (
        counts.groupBy(bucket)
        .agg(F.sum("count"), F.count("*"), F.max("count"))
        .collect()
    )
    total_tokens = vocab_size = max_rare_count = 0
    for _, bucket_tokens, bucket_words, bucket_max in sorted(histogram, reverse=True):
        total_tokens = total_tokens + bucket_tokens
        vocab_size = vocab_size + bucket_words
        if vocab_size > common_words:
            max_rare_count = max(max_rare_count, bucket_max)
    return total_tokens, vocab_size, max_rare_count


def _choose_task_count(num_tokens: int, maxent: MaxEnt, num_cores: int) -> int:
    """Choose a task count giving each task at least one token per weight row, as averaging tiny updates is wasteful.

    Beyond one task per core, each needs one token per weight, several times the size in bytes of the deltas it sends.
    """
    waves = num_tokens // (num_cores * maxent.weights.size)
    return waves * num_cores or min(
        max(num_tokens // len(maxent.weights), 1), num_cores
    )


def _average_parameters(head: Head, texts: DataFrame, num_tasks: int) -> None:
    """Update the head's weights in place with the mean of the per-task deltas, weighted by token count."""

    def average_deltas(chunks: Iterator[pa.Buffer]) -> bytes:
        total_tokens = weighted_sum = np.float64(0)
        for num_tokens, deltas in map(_deserialize_deltas, chunks):
            total_tokens = total_tokens + num_tokens
            weighted_sum = weighted_sum + deltas * num_tokens
        return _serialize_deltas(total_tokens, weighted_sum / total_tokens)

    broadcast_head = broadcast_with_classes(texts.sparkSession, head)
    chunks = texts.coalesce(num_tasks).mapInArrow(
        partial(_train_partition, broadcast_head), "start long, values binary"
    )
    for start, values in tree_reduce_chunks(chunks, average_deltas, num_tasks):
        head.maxent.weights[start : start + _STRIPE_ROWS] += _deserialize_deltas(
            values
        )[1]
    broadcast_head.destroy()


def _train_partition(
    sent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    head, rng = sent.value, np.random.default_rng(0)
    local_model = head.maxent.copy()
    for keys, lengths in _tokenize_slices(batches):
        word_ids = head.tree.find(keys)
        order = rng.permutation(len(keys))
        hashes = head.contexts(build_histories(keys, lengths), word_ids, lengths)
        local_model.descend(
            hashes.take(order, axis=1), head.tree.choices(keys[order], word_ids[order])
        )
    if num_tokens := local_model.tokens - head.maxent.tokens:
        for start in range(0, len(local_model.weights), _STRIPE_ROWS):
            rows = slice(start, start + _STRIPE_ROWS)
            deltas = _serialize_deltas(
                num_tokens, local_model.weights[rows] - head.maxent.weights[rows]
            )
            yield pa.record_batch({"start": [start], "values": [deltas]})


def _serialize_deltas(num_tokens: float, deltas: np.ndarray) -> bytes:
    """Serialize the training token count, followed by a chunk of weight deltas in half precision."""
    return np.float64(num_tokens).tobytes() + deltas.astype(np.float16).tobytes()


def _deserialize_deltas(packed: bytes | pa.Buffer) -> tuple[np.float64, np.ndarray]:
    (num_tokens,) = np.frombuffer(packed, np.float64, 1)
    return num_tokens, np.frombuffer(
        packed, np.float16, offset=num_tokens.nbytes
    ).reshape(-1, WIDTH)


def _emit_rare_token_payloads(
    tree: Broadcast, sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for keys, lengths in _tokenize_slices(batches):
        rare_idx = np.flatnonzero(tree.value.find(keys) >= len(tree.value.keys))
        yield sharding.parcels(
            keys[rare_idx], build_histories(keys, lengths).take(rare_idx, axis=1)
        )


def _score_head(sent: Broadcast, sharding: Sharding, texts: pa.Array) -> dict:
    """Compute each text's partial scores from the head. The first row holds the rare-word payloads for all texts."""
    head, (keys, lengths) = sent.value, token_keys(texts)
    word_ids = head.tree.find(keys)
    history = build_histories(keys, lengths)
    offsets = lengths_to_offsets(lengths)[:-1]
    log_probs = head.scorer.log10_chances(
        head.contexts(history, word_ids, lengths), head.tree.choices(keys, word_ids)
    )
    is_common = word_ids < len(head.tree.keys)
    rare_idx = np.flatnonzero(~is_common)
    log_counts = np.zeros(len(keys))
    log_counts[is_common] = np.log10(head.tree.counts[word_ids[is_common]] + SMOOTHING)
    payloads = sharding.parcels(
        keys[rare_idx],
        history.take(rare_idx, axis=1),
        lengths_to_segment_ids(lengths)[rare_idx],
    ).to_struct_array()
    return {
        "n_tokens": lengths,
        "n_known": np.add.reduceat(is_common, offsets, dtype=np.int64),
        "base_score": np.add.reduceat(log_counts, offsets),
        "score": np.add.reduceat(log_probs, offsets),
        "parcels": pa.ListArray.from_arrays(
            [0] + [len(payloads)] * len(texts), payloads
        ),
    }
