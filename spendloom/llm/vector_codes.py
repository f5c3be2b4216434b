"""Compress vectors to one byte per subvector using product quantisation (Jégou, Douze and Schmid, 2011).

All arithmetic uses integers, with distances from :mod:`spendloom.llm.exact_gemm`. Codebooks and codes are therefore
bit-identical on any machine and under any partitioning. Every training iteration uses all vectors, and each task
emits one partial sum per codebook component, regardless of input size or skew.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    forall,
    inline,
    lit,
    size,
    when,
)

from spendloom.functions.columns import ColumnOrName, column
from spendloom.llm.arrays import (
    lengths_to_segment_ids,
    concat_ranges,
    get_string_buffers,
)
from spendloom.llm.columns import columns_except, quoted
from spendloom.llm.exact_gemm import find_nearest_neighbours

MAX_ENTRIES = 256

# Number of vectors compared with a codebook at once, chosen so that their distances fit in the CPU cache.
_BLOCK_ROWS = 512


@dataclass(frozen=True)
class Codebooks:
    """Fixed-point codebooks, in which a component ``x`` is represented as ``floor(scale * x)``.

    ``entries`` holds the integer centroids, indexed by (subspace, centroid, dimension).
    """

    entries: np.ndarray
    scale: int

    def checksum(self) -> str:
        """Return the SHA-256 of all components as comma-separated decimals, used to identify compatible codes."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        """Split finite vectors into zero-padded integer subvectors, indexed by (subspace, vector, dimension)."""
        num_subspaces, _, subspace_dim = self.entries.shape
        lengths = pc.list_value_length(vectors).to_numpy()
        scaled = np.zeros((len(vectors), num_subspaces * subspace_dim), np.int64)
        scaled[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = np.floor(
            vectors.flatten().to_numpy() * np.float64(self.scale)
        )
        return scaled.reshape(len(vectors), num_subspaces, subspace_dim).swapaxes(0, 1)

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign the subvectors from :meth:`parts_of` to their nearest centroids.

        Return the centroid indices by (vector, subspace) and each vector's total squared error.
        """
        codes = np.empty(parts.shape[1::-1], np.uint8)
        errors = np.zeros(parts.shape[1], np.int64)
        for subspace, (points, centroids) in enumerate(zip(parts, self.entries)):
            for start in range(0, len(points), _BLOCK_ROWS):
                block = slice(start, start + _BLOCK_ROWS)
                codes[block, subspace], distances = find_nearest_neighbours(
                    points[block], centroids
                )
                errors[block] += distances
        return codes, errors


def is_finite(vector: ColumnOrName) -> Column:
    """Return whether the vector is non-null and all its components are finite. The result is never null."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < math.inf), lit(False)
    )


def train_codebooks(
    vectors: DataFrame,
    *,
    parts: int = 4,
    entries: int = MAX_ENTRIES,
    rounds: int = 4,
    scale: int = 1024,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Codebooks:
    """Train a codebook for each of ``parts`` equal-sized subspaces with ``rounds`` iterations of Lloyd's algorithm.

    Centroids are initialised from the vectors with the smallest keys, with nulls last and ties broken by vector. With
    fewer vectors than ``entries``, the codebooks are correspondingly smaller, or empty. Each iteration moves a
    centroid to the floored mean of its subvectors and leaves unused centroids unchanged. Rows are not deduplicated.

    Vectors are zero-padded to the maximum vector length, rounded up to a multiple of ``parts``. Vectors for which
    :func:`encode` would return a null code are excluded.
    """
    if parts < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"There must be at least one part, and from 1 to {MAX_ENTRIES} entries."
        )
    valid_vectors = vectors.select(col(key).alias("id"), col(vector).alias("vector"))
    valid_vectors = valid_vectors.filter(_is_encodable(col("vector"), parts, scale))
    (max_dim,) = valid_vectors.agg(F.max(size("vector"))).first()
    empty_codebooks = Codebooks(
        np.zeros((parts, 0, max(math.ceil((max_dim or 0) / parts), 1)), np.int64), scale
    )
    if max_dim is None:
        return empty_codebooks
    seeds = (
        valid_vectors.orderBy(asc_nulls_last("id"), "vector").limit(entries).toArrow()
    )
    codebooks = replace(
        empty_codebooks,
        entries=empty_codebooks.parts_of(seeds["vector"].combine_chunks()),
    )
    for _ in range(rounds):
        codebooks = _update_centroids(codebooks, valid_vectors.select("vector"))
    return codebooks


def encode(
    vectors: DataFrame, codebooks: Codebooks, *, vector: str = "embedding"
) -> DataFrame:
    """Add ``code`` (each subvector's nearest centroid index, as a byte) and ``error`` (the sum of squared distances).

    Ties go to the lower index. Both columns are null if the vector is null, has a null or non-finite component, has
    more dimensions than the codebooks, or has a norm so large that its error could overflow 64 bits (about a million
    with four subspaces and a scale of 1024). With empty codebooks, every code is null.
    """
    num_subspaces, num_centroids, subspace_dim = codebooks.entries.shape

    @arrow_udf("code binary, error long")
    def encode_batch(batch: pa.Array) -> pa.Array:
        codes, errors = codebooks.assign(codebooks.parts_of(batch.drop_null()))
        packed = pa.Array.from_buffers(
            pa.binary(num_subspaces), len(codes), [None, pa.py_buffer(codes.tobytes())]
        )
        columns = (
            _scatter_to_valid_rows(values, batch)
            for values in (packed.cast(pa.binary()), pa.array(errors))
        )
        return pa.StructArray.from_arrays(list(columns), ["code", "error"])

    can_encode = (
        _is_encodable(column(vector), num_subspaces, codebooks.scale)
        & (size(vector) <= num_subspaces * subspace_dim)
        & lit(num_centroids > 0)
    )
    encoded_columns = inline(array(encode_batch(when(can_encode, col(vector)))))
    return vectors.select(
        *map(quoted, columns_except(vectors, ("code", "error"))), encoded_columns
    )


def decode(
    encoded: DataFrame, codebooks: Codebooks, *, code: str = "code"
) -> DataFrame:
    """Add ``decoded``, each code's centroids concatenated and restored to the original scale. Null codes give null."""
    num_subspaces, _, subspace_dim = codebooks.entries.shape

    @arrow_udf("array<double>")
    def decode_batch(batch: pa.Array) -> pa.Array:
        codes = get_string_buffers(batch.drop_null())[0].reshape(-1, num_subspaces)
        components = (
            codebooks.entries[np.arange(num_subspaces), codes].ravel() / codebooks.scale
        )
        return _scatter_to_valid_rows(
            pa.ListArray.from_arrays(
                np.arange(len(codes) + 1) * num_subspaces * subspace_dim, components
            ),
            batch,
        )

    return encoded.select(
        *map(quoted, columns_except(encoded, ["decoded"])),
        decode_batch(code).alias("decoded"),
    )


def _is_encodable(vector: Column, parts: int, scale: int) -> Column:
    """Check that the vector's norm is small enough for its quantisation error to fit in 64 bits.

    No centroid's norm exceeds the largest vector norm, so the vectors' squared norms bound the error.
    """

    def add_square(acc: Column, component: Column) -> Column:
        magnitude = F.abs(component.cast("double")) * scale + 2
        return acc + magnitude * magnitude

    return (
        aggregate(vector, lit(0.0), add_square) < 2.0**63 / (1 + math.sqrt(parts)) ** 2
    )


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one iteration of Lloyd's algorithm. Totals use decimals to avoid 64-bit overflow on very large tables."""
    shape = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        counts = np.zeros(shape[:2], np.int64)
        for batch in batches:
            subvectors = codebooks.parts_of(batch["vector"])
            for subspace, codes in enumerate(codebooks.assign(subvectors)[0].T):
                np.add.at(sums[subspace], codes, subvectors[subspace])
                counts[subspace] += np.bincount(codes, minlength=shape[1])
        counts = counts.repeat(shape[2])
        used = np.flatnonzero(counts)
        yield pa.record_batch(
            {"component": used, "total": sums.ravel()[used], "count": counts[used]}
        )

    partials = vectors.mapInArrow(
        compute_partial_sums, "component long, total long, count long"
    )
    totals = partials.groupBy("component").agg(
        F.sum(col("total").cast("decimal(38,0)")), F.sum("count")
    )
    components = codebooks.entries.flatten()
    for component, total, count in totals.collect():
        components[component] = int(total) // count
    return replace(codebooks, entries=components.reshape(shape))


def _scatter_to_valid_rows(values: pa.Array, batch: pa.Array) -> pa.Array:
    """Scatter ``values`` to the non-null positions of ``batch``, leaving the other positions null."""
    is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
    return values.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
