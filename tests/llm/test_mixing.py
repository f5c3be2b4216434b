"""Tests that source mixing matches a sequential slot-by-slot reference and stays close to per-source targets."""

from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import lit, struct, xxhash64

from spendloom.llm import queries
from spendloom.llm.columns import word_count
from spendloom.llm.mixing import (
    cyclic_weights,
    golden_ratio,
    mix_sources,
    mix_documents,
    van_der_corput,
)
from spendloom.llm.ordering import with_stored_position
from spendloom.scaling.scratch import checkpoint_to_parquet
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_and_check_collisions,
    read_table_rows,
    make_texts_df,
    with_colliding_columns,
)

DOCS = "doc_id long, source string, length long"
WEIGHTS = "source string, weight double"
POINTS = {
    van_der_corput: lambda slot: int(f"{slot:020b}"[::-1], 2) / 2**20,
    golden_ratio: lambda slot: slot * (5**0.5 - 1) / 2 % 1,
}


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_words = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_words * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_mixed(rows: list, weights: dict, block_words: int) -> None:
    sizes = Counter()
    sampled_words = Counter()
    epochs = defaultdict(list)
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        epochs[row.source] += [row.taken / row.size] if row.size else []
    targets = reference_targets(sizes, weights)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets.get(row.source, 0)),
        )
        assert (
            abs(sampled_words[row.source] - row.target) <= 4 * block_words
            and 0 <= row.taken <= 3 * row.size
        )
    assert all(
        max(doc_epochs) - min(doc_epochs) <= 1
        for doc_epochs in epochs.values()
        if doc_epochs
    )


def test_redistributes_capped_excess_with_edge_case_sources_and_duplicate_rows(
    spark, as_if_huge
):
    rows = [(i, "hot", 100 + i) for i in range(200)] + [
        (i, None, 500) for i in range(20)
    ]
    rows += [(1, "tiny", 7)] * 2 + [
        (None, "mid", 16_000),
        (2, "mid", None),
        (3, "blank", 0),
        (4, "unweighted", 40),
    ]
    weights = {"hot": 1.0, None: 0.5, "tiny": 9.0, "mid": 5.0, "blank": 2.0}
    docs = with_colliding_columns(make_df(spark, rows, DOCS), "taken", "target")
    mix = mix_sources(
        docs,
        make_df(spark, [*weights.items(), ("absent", 5.0)], WEIGHTS),
        "length",
        block_words=64,
    )
    mixed = collect_and_check_collisions(mix.documents())
    assert len(mixed) == len(rows) and {
        row.target for row in mixed if row.source == "mid"
    } == {48_000}
    assert_mixed(mixed, weights, 64)


@pytest.mark.parametrize("sequence", POINTS, ids=lambda sequence: sequence.__name__)
def test_schedule_and_sampled_word_counts_match_sequential_reference(spark, sequence):
    rows = [(i, "abc"[i % 3] if i > 1 else "d", 10 + i % 9) for i in range(90)]
    weights = {"a": 1.0, "b": 2.0, "c": 3.0, "d": 1.0}
    docs = make_df(spark, rows, DOCS)
    sizes = {
        source: sum(size for _, doc_source, size in rows if doc_source == source)
        for source in weights
    }
    boundaries = list(
        accumulate(
            int(reference_targets(sizes, weights)[source] + 0.5) for source in weights
        )
    )
    streams, expected = defaultdict(list), []
    for epoch in (1, 2, 3):
        sort_key = xxhash64(
            xxhash64(lit(0), struct(*docs.columns).cast("string")),
            lit(epoch).cast("long"),
        )
        for doc_id, source, size in docs.orderBy(sort_key).collect():
            streams[source] += [(doc_id, word_index) for word_index in range(size)]
    for slot in range(-(-boundaries[-1] // 10)):
        stream = streams[
            list(weights)[
                bisect_right(boundaries, POINTS[sequence](slot) * boundaries[-1])
            ]
        ]
        expected += [(slot, offset, *word) for offset, word in enumerate(stream[:10])]
        del stream[:10]

    weights_df = make_df(spark, weights.items(), WEIGHTS)
    mix = mix_sources(
        docs.repartition(5), weights_df, "length", block_words=10, sequence=sequence
    )
    assert expected == sorted(
        (
            span.slot,
            span.block_offset + word_index,
            span.doc_id,
            span.first_word + word_index,
        )
        for span in mix.schedule().collect()
        for word_index in range(span.n_words)
    )
    slots_by_doc = {
        doc_id: [slot for slot, _, word_doc_id, _ in expected if word_doc_id == doc_id]
        for doc_id, *_ in rows
    }
    summaries = [
        (doc_id, len(slots), min(slots, default=None))
        for doc_id, slots in slots_by_doc.items()
    ]
    assert_rows(mix.documents().select("doc_id", "taken", "first_slot"), summaries)


def test_source_outside_sequence_range_is_not_sampled(spark):
    docs = make_df(spark, [(1, "a", 100), (2, "b", 100)], DOCS)
    weights = make_df(spark, [("a", 1.0), ("b", 1.0)], WEIGHTS)
    mix = mix_sources(
        docs, weights, "length", sequence=lambda slot: van_der_corput(slot) / 2
    )
    assert_rows(
        mix.documents().select("source", "target", "taken"),
        [("a", 100, 200), ("b", 100, 0)],
    )


def test_every_prefix_of_stored_output_approximates_source_weights(spark):
    rows = [(i // 6, "abc"[i % 3], 10 + i // 6 % 9) for i in range(900)]
    weights = {"a": 1.0, "b": 2.0, "c": 3.0}
    mixed = mix_documents(
        with_colliding_columns(make_df(spark, rows, DOCS)),
        make_df(spark, weights.items(), WEIGHTS),
        "length",
    )
    stored = sorted(
        collect_and_check_collisions(
            with_stored_position(checkpoint_to_parquet(mixed), "place")
        ),
        key=lambda row: row.place,
    )
    assert [row.place for row in stored] == list(range(len(stored)))
    word_counts = Counter()
    for row in stored:
        word_counts[row.source] += row.length
        assert all(
            abs(word_counts[source] - word_counts.total() * weight / 6) <= 20
            for source, weight in weights.items()
        )
    assert abs(word_counts.total() - sum(size for *_, size in rows)) <= 3 * 10


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["", "B", "a", "￿", "😀", None]
    weights = cyclic_weights(
        make_df(spark, zip(sources * 2), "source string"), (1, 2, 3, 4)
    )
    assert_rows(weights, zip(sources, (1, 2, 3, 4, 1, 2)))


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts = make_texts_df(spark, EDGE_CASE_TEXTS).select(word_count("text"))
    assert_rows(
        counts, [(len((text or "").encode().split()),) for text in EDGE_CASE_TEXTS]
    )


def test_mix_meets_targets_on_realistic_documents(spark, small_dir):
    docs = read_table_rows(small_dir, "documents")
    rows = queries.source_mix(spark, small_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc["doc_id"], len(doc["text"].split())) for doc in docs
    )
    assert_mixed(
        rows, dict(zip(sorted({doc["source"] for doc in docs}), cycle((1, 2, 3)))), 1
    )
