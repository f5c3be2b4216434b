"""Shingle sets for a block of texts, and their rarest-first prefixes for prefix filtering."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    iter_text_slices,
)
from spendloom.llm.words import TokenizedTexts, hash_ngrams


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, and the shingle count per text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    # Zero-pad each text so that a non-empty text with fewer than ``width`` words still yields one shingle.
    starts = words.bounds[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(words.bounds[-1] + len(texts) * width, np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = hash_ngrams(padded, width)[concat_ranges(starts, counts)]
    text_ids = lengths_to_segment_ids(counts)
    for start, stop in pairwise(lengths_to_offsets(counts)):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    return shingles[is_first], np.bincount(text_ids[is_first], minlength=len(texts))


def deduplicate_texts(rows: pa.Table) -> pa.Table:
    """Return one row per ``fingerprint`` with its minimum ``first_id``, sorted by fingerprint."""
    indexed = rows.select(["fingerprint", "first_id"]).append_column(
        "index", [np.arange(len(rows))]
    )
    deduped = indexed.group_by("fingerprint", use_threads=False).aggregate(
        [("first_id", "min"), ("index", "min")]
    )
    deduped = deduped.sort_by("fingerprint")
    texts = rows["text"].take(deduped["index_min"])
    return pa.table(
        {
            "fingerprint": deduped["fingerprint"],
            "first_id": deduped["first_id_min"],
            "text": texts,
        }
    )


class Block:
    """The distinct texts processed by one task.

    Shingles are counted by hash prefix: the bucket bits plus the next 32 bits. A collision overestimates the
    frequency of both shingles, which can only add candidates.
    """

    def __init__(self, rows: pa.Table, width: int, bucket_bits: int):
        self._number = rows["block"][0].as_py()
        self._texts = deduplicate_texts(rows)
        shingle_batches = [
            shingle_sets(texts, width)
            for texts in iter_text_slices(self._texts["text"].combine_chunks())
        ]
        self._shingles, self._sizes = map(np.concatenate, zip(*shingle_batches))
        self._counters = self._shingles >> np.uint64(32 - bucket_bits)

    def tallies(self) -> pa.Table:
        """Return one row per bucket with its shingles and their document frequencies within this block."""
        shingle_keys, counts = np.unique(self._counters, return_counts=True)
        buckets, lengths = np.unique(shingle_keys >> 32, return_counts=True)
        offsets = lengths_to_offsets(lengths)
        return pa.table(
            {
                "block": np.full(len(buckets), self._number),
                "bucket": buckets.astype(np.int64),
                "shingles": pa.ListArray.from_arrays(
                    offsets, shingle_keys.astype(np.int32)
                ),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
        )

    def prefixes(self, totals: pa.Table, threshold: Fraction) -> pa.Table:
        """Return one row per text with its prefix, given the :func:`corpus_totals` output for this block.

        Any two texts that meet the threshold share a shingle in their prefixes. Shingles unique to one text sort
        first and cannot match, so they are omitted from ``prefix`` and ``shared``. Both columns are empty when a
        text's prefix contains only unique shingles, which is the common case.
        """
        sizes, n_texts = self._sizes, len(self._sizes)
        doc_freq = np.empty(0, np.int32)
        if len(totals):
            counts = pc.list_flatten(totals.sort_by("bucket")["counts"]).to_numpy()
            doc_freq = counts[np.unique(self._counters, return_inverse=True)[1]]
        text_ids = lengths_to_segment_ids(sizes)
        n_shared = np.bincount(text_ids[doc_freq > 1], minlength=n_texts)
        min_overlap = np.maximum(
            -(-sizes * threshold.numerator // threshold.denominator), 1
        )
        prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)
        n_shared[prefix_lengths == 0] = 0

        shared_indices = np.flatnonzero((doc_freq > 1) & (n_shared > 0)[text_ids])
        rarest_first = self._shingles[
            shared_indices[
                np.lexsort((doc_freq[shared_indices], text_ids[shared_indices]))
            ]
        ].view(np.int64)
        offsets = lengths_to_offsets(n_shared)
        prefix_indices = concat_ranges(offsets[:-1], prefix_lengths)
        return pa.table(
            {
                "fingerprint": self._texts["fingerprint"],
                "first_id": self._texts["first_id"],
                "node": (self._number << 32) + np.arange(n_texts),
                "size": sizes,
                "rarity": np.bincount(text_ids, 1 / doc_freq, n_texts)
                / np.maximum(sizes, 1),
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(prefix_lengths), rarest_first[prefix_indices]
                ),
                "n_shared": n_shared,
                "shared": pa.ListArray.from_arrays(offsets, rarest_first),
            }
        )


def corpus_totals(tallies: pa.Table) -> pa.Table:
    """Replace one bucket's per-block shingle counts with each shingle's total across all blocks."""
    shingles, counts = (
        pc.list_flatten(tallies[name]).to_numpy() for name in ("shingles", "counts")
    )
    _, inverse = np.unique(shingles, return_inverse=True)
    totals = np.minimum(np.bincount(inverse, counts), np.iinfo(np.int32).max).astype(
        np.int32
    )
    offsets = lengths_to_offsets(pc.list_value_length(tallies["counts"]).to_numpy())
    return tallies.select(["block", "bucket"]).append_column(
        "counts", pa.ListArray.from_arrays(offsets, totals[inverse])
    )
