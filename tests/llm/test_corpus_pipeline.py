"""Tests that each pipeline stage processes the previous stage's output. The low-quality texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from spendloom.llm import queries
from spendloom.llm.tables import read_corpus_table
from spendloom.scaling.scratch import checkpoint_to_parquet
from tests.builders import SimulatedStop
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_and_check_collisions,
    generate_text,
    with_colliding_columns,
    write_corpus,
)

QUERIES = [
    queries.embedding_duplicates,
    queries.language_model_scores,
    queries.document_shards,
    queries.token_digests,
    queries.source_mix,
    queries.near_duplicate_texts,
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.benchmark_contamination,
    queries.embedding_codes,
    corpus_pipeline.run,
]


def test_stages_drop_expected_rows_and_preserve_schema(spark, tmp_path):
    alphabets = {"north": "aeiktnsl", "south": "ouñrmbdg"}
    clean = [
        (doc_id, generate_text(doc_id, 60, alphabets[lang]), lang, "web")
        for doc_id, lang in enumerate([*alphabets] * 90)
    ]
    clean.append((500, generate_text(500, 20_000, alphabets["north"]), None, "web"))
    clean.append((None, generate_text(501, 60, alphabets["south"]), None, None))
    low_quality = [
        (200, None, "north", "web"),
        (201, "", None, None),
        (202, clean[0][1].replace(" ", "### "), "north", "web"),
    ]
    numeric = [(300, generate_text(300, 60, "0123456789"), "north", "web")]
    duplicates = [
        clean[0],
        (400, *clean[1][1:]),
        (401, f"{clean[2][1]} kite", "north", "books"),
    ]
    labels = [(doc_id, 1) for doc_id in range(180)]
    data_dir = write_corpus(
        tmp_path, documents=clean + low_quality + numeric + duplicates, labels=labels
    )

    docs = with_colliding_columns(
        read_corpus_table(spark, data_dir, "documents"), "kept", "score", "size"
    )
    outputs = []
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filters:
        result = checkpoint_to_parquet(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        outputs.append(Counter(row[:4] for row in collect_and_check_collisions(result)))
        docs = result

    *filtered, mixed = outputs
    assert filtered == [
        Counter(clean + numeric + duplicates),
        Counter(clean + duplicates),
        Counter(clean),
    ]
    assert mixed.pop(clean[-1]) == 3 and mixed < Counter(clean) and len(mixed) > 170
    tokenized_rows = tokenize(spark, docs, data_dir).collect()
    assert len(tokenized_rows) == len(mixed) + 3
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0
        for row in tokenized_rows
    )
    assert sorted(row.slot for row in tokenized_rows) == list(
        range(len(tokenized_rows))
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_null_empty_long_and_duplicate_rows(spark, tmp_path, name):
    blank = [
        (0, None, None, None),
        (1, "", "north", "web"),
        (None, EDGE_CASE_TEXTS[2], None, "web"),
    ]
    clean = [
        (doc_id, generate_text(doc_id, 60, "aeiktnsl"), "north", "web")
        for doc_id in range(10, 40)
    ]
    clean.append((None, generate_text(1, 20_000, "aeiktnsl"), "north", "web"))
    data_dir = write_corpus(tmp_path, documents=blank + clean + clean[:1])
    docs = with_colliding_columns(
        read_corpus_table(spark, data_dir, "documents"), "kept", "score", "size"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    if name == "bpe_tokens":
        actual = [
            (row.doc_id, row.n_tokens > 0, row.lossless)
            for row in result.orderBy("slot").collect()
        ]
        assert actual == [
            (doc_id, bool(text), True) for doc_id, text, *_ in blank + clean + clean[:1]
        ]
    else:
        expected = blank + clean if name == "near_duplicates" else clean + clean[:1]
        assert Counter(
            row[:4] for row in collect_and_check_collisions(result)
        ) == Counter(expected)


def test_resumes_at_interrupted_stage_and_reruns_all_stages_on_new_input(
    spark, tmp_path, monkeypatch
):
    started_stages, work_dir = [], tmp_path / "work"

    def make_filter_stage(index: int):
        def stage(_, docs, __):
            started_stages.append(index)
            if started_stages == [0, 1, 2]:
                raise SimulatedStop
            return docs.filter(f"doc_id != {index}")

        return f"without_{index}", stage

    def run_and_collect_ids(n_docs: int | None = None) -> list[int]:
        if n_docs:
            write_corpus(
                tmp_path,
                documents=[(doc_id, "text", None, None) for doc_id in range(n_docs)],
            )
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run_pending_stages(
                spark.newSession(), tmp_path, work_dir
            ).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_filter_stage, range(4)))
    )
    with pytest.raises(SimulatedStop):
        run_and_collect_ids(5)
    assert {
        file.relative_to(work_dir).parts[0] for file in work_dir.rglob("*.parquet")
    } == {"without_1"}
    assert run_and_collect_ids() == run_and_collect_ids() == [4] and started_stages == [
        0,
        1,
        2,
        2,
        3,
    ]
    assert run_and_collect_ids(6) == [4, 5] and started_stages[5:] == [0, 1, 2, 3]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_produce_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
