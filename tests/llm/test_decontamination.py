"""Tests that the positional index finds the same matches as a brute-force scan of every text."""

import random
import re

import duckdb
import pytest

from spendloom.llm import queries, queries_sql
from spendloom.llm.decontamination import BenchmarkContamination
from spendloom.llm.positional_index import WORD_PATTERN, PositionalIndex
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_and_check_collisions,
    generate_text,
    make_texts_df,
    with_colliding_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> list[bytes]:
    return re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())


def find_earliest_match_end(
    words: list, window: list, start: int, slop: int
) -> int | None:
    remaining = list(window)
    for position, word in enumerate(words[start : start + len(window) + slop], start):
        if word == remaining[0]:
            del remaining[0]
        if not remaining:
            return position + 1
    return None


def reference_matches(
    texts: list, items: list, width: int = 10, slop: int = 0
) -> set[tuple]:
    windows = [
        (item_id, words[offset : offset + width])
        for item_id, text in items
        if (words := words_of(text))
        for offset in range(max(len(words) - width + 1, 1))
    ]
    return {
        (doc_id, item_id, start, end)
        for doc_id, words in enumerate(map(words_of, texts))
        for item_id, window in windows
        for start, word in enumerate(words)
        if word == window[0]
        and (end := find_earliest_match_end(words, window, start, slop))
    }


def assert_summaries(rows: list, texts: list, matches: set[tuple]) -> None:
    for row in rows:
        doc_matches = [match[1:] for match in matches if match[0] == row.doc_id]
        hit_positions = sorted(
            {
                position
                for _, start, end in doc_matches
                for position in range(start, end)
            }
        )
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(words_of(texts[row.doc_id])),
            len(hit_positions),
            bool(hit_positions),
        )
        assert [
            position for span in row.spans for position in range(*span)
        ] == hit_positions
        assert all(
            prev_span.end < next_span.start
            for prev_span, next_span in zip(row.spans, row.spans[1:])
        )
        assert row.item_ids == sorted({item_id for item_id, *_ in doc_matches} - {None})


@pytest.mark.parametrize(
    ("width", "slop", "large"), [(4, 0, False), (5, 2, False), (3, 1, True)]
)
def test_exact_and_sloppy_phrase_matches_with_small_vocabulary(
    spark, request, width, slop, large
):
    if large:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(width)

    def make_text(max_words: int) -> str:
        return " ".join(
            rng.choices("abcdef", (9, 5, 3, 2, 1, 1), k=rng.randint(0, max_words))
        )

    texts = [make_text(80) for _ in range(40)]
    items = [(item_id, make_text(9)) for item_id in range(25)]
    index = PositionalIndex.build(make_texts_df(spark, texts), keep_text=False)
    contamination = BenchmarkContamination(
        index, make_df(spark, items, ITEM_SCHEMA), width=width, slop=slop
    )
    expected = reference_matches(texts, items, width, slop)
    assert_rows(contamination.matches(), expected)
    assert_summaries(contamination.documents().collect(), texts, expected)


def test_handles_edge_case_long_and_duplicate_texts_and_items(spark):
    question = generate_text(1, 25)
    long_text = generate_text(2, 30_000, "abcdefghij")
    nine_words = " ".join(question.split()[:9])
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_text} {question.upper()}",
        question.replace(" ", " -- "),
        nine_words,
        "no name",
    ]
    items = [
        (1, question),
        (1, question),
        (10, question),
        (2, "One!"),
        (2, "école"),
        (3, None),
        (4, "?"),
    ]
    items += [(5, "x" * 70_000), (None, "no name"), (6, "a word that no document has")]
    docs = with_colliding_columns(
        make_texts_df(spark, texts), "n_words", "spans", "doc", "term"
    )
    contamination = BenchmarkContamination(
        PositionalIndex.build(docs.union(docs)),
        with_colliding_columns(make_df(spark, items, ITEM_SCHEMA)),
    )
    rows = collect_and_check_collisions(contamination.documents())
    assert sorted((row.doc_id, row.text) for row in rows) == sorted(
        [*enumerate(texts)] * 2
    )
    assert_summaries(rows, texts, reference_matches(texts, items))
    assert {
        row.doc_id: row.n_hit for row in rows if row.doc_id >= len(EDGE_CASE_TEXTS)
    } == {11: 25, 12: 25, 13: 0, 14: 2}


def test_phrase_does_not_match_across_document_boundary(spark):
    docs = make_df(spark, [("one two",), ("three four",)], "text string").coalesce(1)
    index = PositionalIndex.build(docs, keep_text=False)
    contamination = BenchmarkContamination(
        index, make_df(spark, [(1, "two three")], ITEM_SCHEMA), slop=3
    )
    assert_rows(contamination.documents(), [(2, 0, [], [], False)] * 2)


def test_saved_index_is_reusable_with_new_and_empty_benchmarks(spark, tmp_path):
    docs = make_df(
        spark, [(None, "red fish"), (None, "blue fish")], "doc_id long, text string"
    )
    PositionalIndex.build(docs, str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    for items, expected in ([(7, "Blue fish")], [("blue fish",)]), ([], []):
        result = BenchmarkContamination(
            index, make_df(spark, items, ITEM_SCHEMA)
        ).documents()
        assert result.count() == 2
        assert_rows(result.filter("contaminated").select("text"), expected)


def test_matches_duckdb_on_realistic_documents(spark, medium_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(queries_sql.BENCHMARK_CONTAMINATION).fetchall()
    assert_rows(queries.benchmark_contamination(spark, medium_dir), expected)
    assert any(contaminated for *_, contaminated in expected)
