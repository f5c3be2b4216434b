"""Dot products are exact beyond double precision, and product quantisation codes match an integer reference."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendloom.llm import queries
from spendloom.llm.exact_gemm import (
    dot_products,
    limb_bits,
    split_limbs,
    find_nearest_neighbours,
)
from spendloom.llm.vector_codes import decode, encode, train_codebooks
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    collect_and_check_collisions,
    read_table_rows,
    with_colliding_columns,
    write_corpus,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_nearest_codeword(
    subvector: list[int], codebook: list[list[int]]
) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, codeword)), code)
        for code, codeword in enumerate(codebook)
    )


def reference_quantisation(
    vectors: list, num_subspaces: int = 4, codebook_size: int = 256
) -> tuple[list, list, list]:
    """Return the codes, squared errors and flattened codebooks. The vectors must be sorted by id."""
    subspace_dim = len(vectors[0]) // num_subspaces
    subspace_matches = []
    components = []
    for start in range(0, num_subspaces * subspace_dim, subspace_dim):
        subvectors = [
            [math.floor(1024 * value) for value in vector[start : start + subspace_dim]]
            for vector in vectors
        ]
        codebook = subvectors[:codebook_size]
        for _ in range(4):
            assignments = [
                reference_nearest_codeword(subvector, codebook)[1]
                for subvector in subvectors
            ]
            for code in set(assignments):
                members = [
                    subvector
                    for subvector, assignment in zip(subvectors, assignments)
                    if assignment == code
                ]
                codebook[code] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        subspace_matches.append(
            [
                reference_nearest_codeword(subvector, codebook)
                for subvector in subvectors
            ]
        )
        components += [value for codeword in codebook for value in codeword]
    codes = [bytes(code for _, code in matches) for matches in zip(*subspace_matches)]
    return (
        codes,
        [
            sum(distance for distance, _ in matches)
            for matches in zip(*subspace_matches)
        ],
        components,
    )


def reference_report(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = zip(*sorted(rows))
    codes, errors, components = reference_quantisation(list(vectors))
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    checksum = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    encoded_rows = zip(ids, map(bytes.hex, codes), errors)
    return [
        (*row, error_by_label[label], checksum)
        for row, label in zip(encoded_rows, labels)
    ]


@given(st.integers(1, 300), st.integers(0, 53), st.randoms(use_true_random=True))
def test_dot_products_match_arbitrary_precision_integers(dim, left_bits, rng):
    left, right = (
        np.array(
            [
                [rng.choice((-1, 1, rng.random())) * 2**bits for _ in range(dim)]
                for _ in range(3)
            ],
            np.int64,
        )
        for bits in (left_bits, 53 - left_bits)
    )
    assert (
        dot_products(left - 1, right).tolist()
        == ((left - 1).astype(object) @ right.astype(object).T).tolist()
    )
    max_limb = max(np.abs(limb).max() for limb in split_limbs(left - 1, limb_bits(dim)))
    assert dim * int(max_limb) ** 2 < 2**53


def test_nearest_neighbour_is_exact_beyond_double_precision_and_breaks_ties_by_index():
    offset = 2**29
    codebook = np.array(
        [[offset + 2, offset], [offset + 1, offset + 1], [offset - 1, offset - 1]]
    )
    nearest, distances = find_nearest_neighbours(np.array([[offset, offset]]), codebook)
    assert (nearest.tolist(), distances.tolist()) == ([1], [2])


@pytest.mark.parametrize("centre", [0, 300_000])
def test_codes_match_reference_with_ties_and_duplicate_rows(spark, centre):
    rng = random.Random(centre)
    rows = sorted(
        (i // 2, [centre + rng.randint(-9, 9) / 2048 for _ in range(6)])
        for i in range(300)
    )
    rows += [(None, rows[0][1])] * 150
    vectors_df = make_df(spark, rows[::-1], VECTOR_SCHEMA).repartition(5)
    codebooks = train_codebooks(vectors_df, parts=3, entries=16)
    codes, errors, components = reference_quantisation(
        [vector for _, vector in rows], 3, 16
    )
    assert codebooks.entries.ravel().tolist() == components
    assert_rows(
        encode(vectors_df, codebooks),
        [(*row, *encoded) for row, *encoded in zip(rows, codes, errors)],
    )


def test_invalid_vectors_get_null_codes_and_short_vectors_are_zero_padded(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [0.0, -math.inf], [1e30]]
    rows = list(enumerate([*invalid_vectors, [1.0, -0.5, 0.25], [2.0], []]))
    vectors_df = with_colliding_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "code", "error", "decoded"
    )
    codebooks = train_codebooks(vectors_df, parts=2)
    actual = sorted(
        collect_and_check_collisions(decode(encode(vectors_df, codebooks), codebooks)),
        key=lambda row: row.vec_id,
    )
    assert [(row.code, row.error, row.decoded) for row in actual] == [
        (None, None, None)
    ] * len(invalid_vectors) + [
        (bytes([0, 0]), 0, [1.0, -0.5, 0.25, 0.0]),
        (bytes([1, 1]), 0, [2.0, 0.0, 0.0, 0.0]),
        (bytes([2, 1]), 0, [0.0] * 4),
    ]
    assert_rows(
        encode(make_df(spark, [(1, [0.0] * 5)], VECTOR_SCHEMA), codebooks).select(
            "code"
        ),
        [(None,)],
    )


def test_codebooks_trained_on_empty_input_produce_null_codes(spark):
    codebooks = train_codebooks(make_df(spark, [], VECTOR_SCHEMA))
    assert_rows(
        encode(make_df(spark, [(1, [1.0])], VECTOR_SCHEMA), codebooks),
        [(1, [1.0], None, None)],
    )


def test_report_drops_invalid_vectors_and_groups_null_labels(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (i, [rng.randint(-999, 999) / 4096 for _ in range(8)], (None, 1, 2)[i % 3])
        for i in range(5, 300)
    ]
    data_dir = write_corpus(
        tmp_path,
        embeddings=[(0, None, 1), (1, [math.inf] * 8, None), (2, [None] * 8, 2), *rows],
    )
    assert_rows(queries.embedding_codes(spark, data_dir), reference_report(rows))


def test_report_matches_reference_for_realistic_vectors(spark, small_dir):
    rows = [tuple(row.values()) for row in read_table_rows(small_dir, "embeddings")]
    assert_rows(queries.embedding_codes(spark, small_dir), reference_report(rows))
