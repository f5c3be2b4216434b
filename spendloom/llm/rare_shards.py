"""The rare-word part of the language model. It grows with the corpus, so it is stored in tables sharded by word class.

Instead of broadcasting the model, each rare-word occurrence is shuffled to the task that holds its class, along with
the few bytes of context the features need. Occurrences for one shard are batched into a binary payload (a *parcel*).
Scores are returned in batches too, so the number of shuffled rows does not scale with texts times shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from spendloom.functions.columns import union_by_name
from spendloom.llm.arrays import lengths_to_offsets, get_string_buffers
from spendloom.llm.maxent import CONTEXT_LENGTH, MaxEnt, Scorer, contexts
from spendloom.llm.word_tree import SUFFIX_BITS, SMOOTHING, WIDTH, RareWordForest
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint_to_parquet

PAYLOAD_SCHEMA = "shard long, tokens binary"

# One occurrence: the word's key, the preceding words, and the index of its text within the batch.
_TOKEN_DTYPE = np.dtype(
    [("key", np.int64), ("history", np.uint32, CONTEXT_LENGTH), ("text", np.uint32)]
)

# A shard's result for one occurrence: the text index, the word's training count, and its log10 probability.
_RESULT_DTYPE = np.dtype(
    [("text", np.uint32), ("count", np.int64), ("chance", np.float64)]
)

_CLASSES_PER_SHARD = 4
_WEIGHTS_PER_TOKEN = 4
_STRIPE_BITS = 6


@dataclass(frozen=True)
class Sharding:
    """Rare-word partitioning: a key's lowest ``class_bits`` bits are its class, and classes map to shards round-robin."""

    shards: int
    class_bits: int
    shard_tokens: int

    @classmethod
    def fitting(
        cls, rare_counts: np.ndarray, shard_tokens: int, min_shards: int
    ) -> "Sharding":
        """Size shards to about ``shard_tokens`` at most, with enough classes to split even the most frequent suffix."""
        total_tokens = int(rare_counts.sum())
        n_shards = max(math.ceil(total_tokens / shard_tokens), min_shards) | 1
        classes_per_suffix = math.ceil(
            _CLASSES_PER_SHARD
            * n_shards
            * int(rare_counts.max())
            / max(total_tokens, 1)
        )
        return cls(
            n_shards,
            SUFFIX_BITS + max(classes_per_suffix - 1, 0).bit_length(),
            shard_tokens,
        )

    def parcels(
        self, keys: np.ndarray, history: np.ndarray, text_ids: np.ndarray | int = 0
    ) -> pa.RecordBatch:
        """Serialize rare-word occurrences into one payload row per destination shard."""
        tokens = np.empty(len(keys), _TOKEN_DTYPE)
        tokens["key"], tokens["history"], tokens["text"] = keys, history.T, text_ids
        shard_ids = keys % 2**self.class_bits % self.shards
        shards, counts = np.unique(shard_ids, return_counts=True)
        # NumPy sorts narrow integers in linear time.
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        return pa.record_batch(
            {"shard": shards, "tokens": _serialize_tokens(tokens.take(order), counts)}
        )


@dataclass(frozen=True)
class RareShards:
    """Model tables keyed by ``shard``: ``words`` (``token``, ``count``) and ``weights`` (``stripe``, ``values``)."""

    sharding: Sharding
    words: DataFrame
    weights: DataFrame

    @classmethod
    def train(
        cls, sharding: Sharding, counts: DataFrame, parcels: DataFrame
    ) -> "RareShards":
        """Train each shard on all occurrences of its words. One task owns its weights, so no averaging is needed."""
        words = counts.withColumn(
            "shard", pmod("token", lit(2**sharding.class_bits)) % sharding.shards
        )

        def fit_shard(shard_words: pa.Table, shard_payloads: pa.Table) -> pa.Table:
            tree, maxent = _init_shard_model(shard_words, sharding)
            # Sort before the seeded permutation so the training order does not depend on payload arrival order.
            tokens = _deserialize_tokens(shard_payloads.sort_by("tokens"))[0]
            tokens = tokens.take(np.random.default_rng(0).permutation(len(tokens)))
            maxent.descend(contexts(tokens["history"].T), tree.choices(tokens["key"]))
            stripes = maxent.weights.astype(np.float16).reshape(
                -1, WIDTH << _STRIPE_BITS
            )
            shard_ids = np.full(len(stripes), shard_words["shard"][0].as_py())
            return pa.table(
                {
                    "shard": shard_ids,
                    "stripe": np.arange(len(stripes)),
                    "values": list(map(bytes, stripes)),
                }
            )

        cogrouped = words.groupBy("shard").cogroup(parcels.groupBy("shard"))
        return cls(
            sharding,
            words,
            checkpoint_to_parquet(
                cogrouped.applyInArrow(
                    fit_shard, "shard long, stripe long, values binary"
                )
            ),
        )

    def scores(self, parcels: DataFrame) -> DataFrame:
        """Compute the rare-word contribution to ``n_known``, ``base_score`` and ``score`` for each text ``number``.

        Each payload carries the ``number`` of the first text in its batch. A word that is rare in training can be a
        hot key at scoring time, so each shard is replicated across tasks in proportion to its total payload size.
        """
        sharding = self.sharding
        n_replicas = ceil(
            F.sum(octet_length("tokens"))
            / (2 * sharding.shard_tokens * _TOKEN_DTYPE.itemsize)
        )
        replica_counts = LookupTable(
            parcels.groupBy("shard").agg(n_replicas.alias("copies"))
        )
        salted = replica_counts.join(parcels, ["shard"]).withColumn(
            "copy", pmod(xxhash64("number"), "copies")
        )
        model = replica_counts.join(
            union_by_name([self.words, self.weights]), ["shard"]
        )
        model = model.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))

        def score_shard(shard_model: pa.Table, shard_payloads: pa.Table) -> pa.Table:
            tree, maxent = _init_shard_model(
                shard_model.select(["token", "count"]).drop_null(), sharding
            )
            stripes = maxent.weights.reshape(-1, WIDTH << _STRIPE_BITS)
            for stripe_id, values in _rows(
                shard_model.select(["stripe", "values"]).drop_null()
            ):
                stripes[stripe_id] = np.frombuffer(values, np.float16)
            tokens, sizes = _deserialize_tokens(shard_payloads)
            results = np.empty(len(tokens), _RESULT_DTYPE)
            scorer = Scorer(maxent.weights)
            results["text"], results["count"] = tokens["text"], tree.counts_of(
                tokens["key"]
            )
            results["chance"] = scorer.log10_chances(
                contexts(tokens["history"].T), tree.choices(tokens["key"])
            )
            return pa.table(
                {
                    "number": shard_payloads["number"],
                    "tokens": _serialize_tokens(results, sizes),
                }
            )

        cogrouped = (
            model.drop("copies")
            .groupBy("shard", "copy")
            .cogroup(salted.drop("copies").groupBy("shard", "copy"))
        )
        results_by_batch = cogrouped.applyInArrow(
            score_shard, "number long, tokens binary"
        ).groupBy("number")
        return results_by_batch.applyInArrow(
            _sum_per_text, "number long, n_known long, base_score double, score double"
        )


def _sum_per_text(parcels: pa.Table) -> pa.Table:
    """Aggregate one batch's results from all shards into per-text totals."""
    results, _ = _deserialize_tokens(parcels, _RESULT_DTYPE)
    text_ids = results["text"].astype(np.intp)
    counts = results["count"]
    base_score, score = (
        np.bincount(text_ids, values)
        for values in (np.log10(counts + SMOOTHING), results["chance"])
    )
    text_numbers = parcels["number"][0].as_py() + np.arange(len(score))
    n_known = np.bincount(text_ids[counts > 0], minlength=len(score))
    return pa.table(
        {
            "number": text_numbers,
            "n_known": n_known,
            "base_score": base_score,
            "score": score,
        }
    )


def _init_shard_model(
    words: pa.Table, sharding: Sharding
) -> tuple[RareWordForest, MaxEnt]:
    """Build a shard's word tree and a weight table sized in proportion to its total word count."""
    words = words.sort_by("token")
    counts = words["count"].to_numpy()
    table_bits = max(
        (int(counts.sum()) * _WEIGHTS_PER_TOKEN // WIDTH).bit_length(), _STRIPE_BITS
    )
    return RareWordForest(
        words["token"].to_numpy(), counts, sharding.class_bits
    ), MaxEnt(table_bits)


def _serialize_tokens(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``tokens`` into consecutive segments of the given ``sizes`` and serialize each as a binary value."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(sizes) * tokens.itemsize),
        pa.py_buffer(tokens.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def _deserialize_tokens(
    parcels: pa.Table, dtype: np.dtype = _TOKEN_DTYPE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all payloads and the token count of each payload."""
    data, offsets = get_string_buffers(
        parcels["tokens"].cast(pa.large_binary()).combine_chunks()
    )
    return data.view(dtype), np.diff(offsets) // dtype.itemsize


def _rows(table: pa.Table) -> Iterator[tuple]:
    return zip(*table.to_pydict().values())
