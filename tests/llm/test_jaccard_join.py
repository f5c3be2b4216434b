"""Tests that the grouped prefix join finds the same similarity edges as a brute-force comparison of all pairs."""

import random
import re
from fractions import Fraction
from itertools import combinations, product

import pytest

from spendloom.llm import group_pairs, queries
from spendloom.llm.columns import WORD_PATTERN
from spendloom.llm.jaccard_join import JaccardJoin
from spendloom.llm.tiles import paired_members
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_and_check_collisions,
    generate_text,
    reference_component_ids,
    read_table_rows,
    make_texts_df,
    with_colliding_columns,
)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_edges(
    sets: list[frozenset], threshold: str = "0.75"
) -> dict[tuple[int, int], float]:
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }


def reference_components(sets: list[frozenset], threshold: str = "0.75") -> list[tuple]:
    component_ids = reference_component_ids(
        range(len(sets)), reference_edges(sets, threshold)
    )
    return [
        (doc_id, len(sets[doc_id]), component_id)
        for doc_id, component_id in component_ids.items()
    ]


def generate_near_duplicate_texts(seed: int) -> list[str]:
    """Generate distinct texts by random edits, using a small vocabulary so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), {}
    while len(texts) < 220:
        words = (
            rng.choice(list(texts)).split()
            if texts and rng.random() < 0.9
            else rng.choices("abcdef", k=30)
        )
        for _ in range(rng.randint(1, 4)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = rng.choices(
                "abcdefgh", k=rng.randint(0, 2)
            )
        texts[" ".join(words)] = None
    return list(texts)


@pytest.mark.parametrize(
    ("threshold", "width", "large"), [("0.75", 3, False), ("0.6", 5, True)]
)
def test_edges_and_components_match_brute_force(
    spark, request, threshold, width, large
):
    if large:
        request.getfixturevalue("as_if_huge")
    texts = generate_near_duplicate_texts(width)
    sets = [shingles(text, width) for text in texts]
    join = JaccardJoin(
        make_texts_df(spark, texts),
        threshold=float(threshold),
        width=width,
        block_bytes=2000,
    )
    assert_rows(
        join.pairs(),
        [
            (*pair, similarity)
            for pair, similarity in reference_edges(sets, threshold).items()
        ],
    )
    assert_rows(
        join.components().drop("text", "first_id"),
        reference_components(sets, threshold),
    )


def test_handles_edge_case_and_long_texts_and_similarity_at_threshold(spark):
    long_text = generate_text(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        long_text,
        f"{long_text} more",
        "a b c d e f g",
        "a b c d e f g h",
        "k l m n o p",
        "k l m n o p q",
    ]
    result = JaccardJoin(
        with_colliding_columns(
            make_texts_df(spark, texts), "n_shingles", "component_id"
        )
    ).components()
    actual = sorted(
        (row.doc_id, row.n_shingles, row.component_id)
        for row in collect_and_check_collisions(result)
    )
    assert actual == reference_components([shingles(text) for text in texts])
    assert [component_id for *_, component_id in actual[-4:]] == [14, 14, 16, 17]


def test_deduplication_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (None, text),
        (5, other_text),
        (None, "alone"),
    ]
    rows += [(8, ""), (8, ""), (9, None)]
    deduplicated_df = JaccardJoin(
        make_df(spark, rows, "doc_id long, text string")
    ).deduplicated()
    assert_rows(
        deduplicated_df,
        [(5, text), (5, other_text), (None, "alone"), (8, ""), (8, ""), (9, None)],
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    words = generate_text(3, 150).split()
    candidate_counts = []
    verify = JaccardJoin._verified
    near_duplicates = [
        " ".join([*words[: i % 150], f"edit{i}", *words[i % 150 + 1 :]])
        for i in range(600)
    ]

    def count_candidates(join, candidates):
        candidate_counts.append(candidates.count())
        return verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", count_candidates)
    result = JaccardJoin(
        make_texts_df(spark, near_duplicates + near_duplicates[:1] * 300)
    ).components()
    assert_rows(
        result.select("component_id", "first_id"),
        [(0, doc_id if doc_id < 600 else 0) for doc_id in range(900)],
    )
    assert sum(candidate_counts) <= 4 * len(near_duplicates)


@pytest.mark.parametrize("count", [300, 3000])
def test_templated_texts_produce_fewer_join_rows_than_input_rows(
    spark, monkeypatch, count
):
    template, row_counts = generate_text(4, 84), []

    def record_row_counts(step):
        def wrapper(*args):
            df = step(*args)
            row_counts.append(df.count())
            return df

        return wrapper

    for name in ("_of_like_size", "paired_members"):
        monkeypatch.setattr(
            group_pairs, name, record_row_counts(getattr(group_pairs, name))
        )
    # Each consecutive pair of texts shares an ending, giving it a distinct shingle prefix and so its own group.
    texts = [
        f"{template} {generate_text(10 + i, 15 + i % 3)} {generate_text(10**6 + i // 2, 5)}"
        for i in range(count)
    ]
    result = JaccardJoin(make_texts_df(spark, texts)).components()
    assert (
        result.filter("component_id != doc_id").isEmpty()
        and row_counts
        and sum(row_counts) < 300
    )


def test_multi_tile_groups_yield_each_member_pair_once(spark, as_if_huge):
    groups = {1: range(40), 2: range(100, 123), 3: [200], 4: [300]}
    members = make_df(
        spark,
        [(key, member) for key, group in groups.items() for member in group],
        "key long, member long",
    )
    pairs = [(1, 2), (3, 1), (2, 2)]
    expected = [pair for a, b in pairs for pair in product(groups[a], groups[b])]
    assert_rows(
        paired_members(make_df(spark, pairs, "a long, b long"), members), expected
    )


def test_matches_brute_force_on_realistic_documents(spark, medium_dir):
    docs = sorted(
        read_table_rows(medium_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    components = reference_components([shingles(doc["text"]) for doc in docs])
    expected = [
        (docs[doc_index]["doc_id"], n_shingles, docs[component_index]["doc_id"])
        for doc_index, n_shingles, component_index in components
    ]
    assert_rows(
        queries.near_duplicate_texts(spark, medium_dir).drop("first_id"), expected
    )
