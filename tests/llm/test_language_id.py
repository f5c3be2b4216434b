"""Tests for the n-gram spectrum kernel and the language classifier, including accuracy on held-out texts."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from spendloom.llm import language_id, queries
from spendloom.llm.language_id import (
    LanguageClassifier,
    fit_classifier,
    identify_languages,
)
from spendloom.llm.spectrum_kernel import Passages
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_and_check_collisions,
    generate_text,
    read_table_rows,
    make_texts_df,
    with_colliding_columns,
)

# Synthetic languages, each defined by its alphabet.
ALPHABETS = {"north": "aeiktnsl", "south": "aeiouñrl", "greek": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (generate_text(seed, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(60)
    ]
    rows += [rows[0]] * 100 + [
        (None, "none"),
        ("123", "digits"),
        (generate_text(1, 60), None),
    ]
    return fit_classifier(
        make_df(spark, rows, "text string, lang string"),
        texts_per_language=40,
        landmarks=96,
    )


def test_kernel_equals_cosine_similarity_of_ngram_sets():
    def extract_ngrams(text: str) -> set[str]:
        padded = f"    {text}   "
        return {
            padded[end - length : end]
            for length in (1, 2, 3, 4)
            for end in range(4, len(padded) + 1)
        }

    left_vector, right_vector = Passages(
        pa.array(["Banana, banana", "ananas"])
    ).vectors()
    left = extract_ngrams("banana  banana")
    right = extract_ngrams("ananas")
    assert left_vector @ right_vector == pytest.approx(
        len(left & right) / math.sqrt(len(left) * len(right))
    )


def test_classifier_matches_kernel_ridge_solution(spark):
    # Each text is short enough to equal its three excerpts, so it counts four times. All texts are landmarks.
    rows = [
        (generate_text(seed, 3, alphabet)[:12], lang)
        for lang, alphabet in sorted(ALPHABETS.items())
        for seed in range(8)
    ]
    model = fit_classifier(make_df(spark, rows, "text string, lang string"), ridge=2.0)
    texts, labels = zip(*rows)
    test_texts = pa.array(
        [generate_text(99, 5, alphabet) for _, alphabet in sorted(ALPHABETS.items())]
    )
    train_vectors = Passages(pa.array(texts)).vectors().astype(float)
    targets = np.array(labels)[:, None] == sorted(ALPHABETS)
    coefficients = np.linalg.solve(
        train_vectors @ train_vectors.T + 2.0 / 4 * np.eye(len(rows)), targets
    )
    expected = Passages(test_texts).vectors() @ train_vectors.T @ coefficients
    assert Passages(test_texts).times(model.weights) == pytest.approx(
        expected, abs=2e-3
    )
    assert model.predict(test_texts)["score"] == pytest.approx(
        expected.max(axis=1), abs=2e-3
    )


def test_landmarks_are_sampled_across_long_texts(spark):
    rows = [
        ("north", f"{'a' * 4000}{'b' * 4000}{'c' * 3998}{i:02d}") for i in range(40)
    ]
    examples = language_id._with_excerpts(
        language_id._sample_per_language(
            make_df(spark, rows, "lang string, text string"), 40
        )
    )
    passages = [
        text
        for text in language_id._select_landmarks(examples, 160).to_pylist()
        if len(text) == 4000
    ]
    assert len(passages) == 40 and {passage[0] for passage in passages} == set("abc")


def test_supports_more_than_1000_labels(spark):
    rows = [
        ("".join(chr(0x4E00 + 5 * i + offset) for offset in range(5)), f"l{i}")
        for i in range(1001)
    ]
    model = fit_classifier(make_df(spark, rows, "text string, lang string"))
    texts, labels = zip(*rows)
    assert tuple(model.predict(pa.array(texts))["lang_pred"]) == labels


def test_breaks_ties_by_language_sort_order(classifier):
    tied_classifier = LanguageClassifier(
        ("first", "twin"), classifier.weights[:, [1, 1]]
    )
    assert tied_classifier.predict(
        pa.array([generate_text(5, 20, ALPHABETS["north"])])
    )["lang_pred"].tolist() == ["first"]


def test_handles_edge_case_long_and_duplicate_texts(spark, classifier):
    mostly_greek = f"{generate_text(7, 2000, ALPHABETS['north'])} {generate_text(7, 30_000, ALPHABETS['greek'])}"
    texts = [
        mostly_greek,
        generate_text(99, 15, ALPHABETS["south"]).upper(),
        "12 + 3 😀 ́",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_texts_df(spark, texts)
    rows = collect_and_check_collisions(
        identify_languages(
            with_colliding_columns(docs.union(docs), "score"), classifier
        )
    )
    predictions = sorted({(row.doc_id, row.lang_pred, row.score) for row in rows})
    assert classifier.languages == ("greek", "north", "south")
    assert len(rows) == 2 * len(predictions) == 2 * len(texts)
    assert [lang for _, lang, _ in predictions[:6]] == [
        "greek",
        "south",
        "und",
        "und",
        "und",
        "und",
    ]
    assert all(
        lang in ALPHABETS and 0 <= score <= 1 for _, lang, score in predictions[6:]
    )


def test_scores_are_independent_of_batching(classifier):
    texts = [
        generate_text(seed, 10 * seed, ALPHABETS["north"] + "ñ")
        for seed in range(1, 70)
    ]
    unbatched_scores = [
        classifier.predict(pa.array([text]))["score"][0] for text in texts
    ]
    assert np.array_equal(
        classifier.predict(pa.array(texts))["score"], unbatched_scores
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_texts_df(spark, ["some words"]).withColumn(
        "lang", lit(None).cast("string")
    )
    assert_rows(
        identify_languages(docs, fit_classifier(docs)).select("lang_pred", "score"),
        [("und", 0.0)],
    )


def test_held_out_accuracy_on_realistic_documents(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents")
    expected = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2
    }
    held_out = queries.document_languages(spark, medium_dir).filter("held_out")
    predictions = dict(held_out.select("doc_id", "lang_pred").collect())
    assert predictions.keys() == expected.keys() and len(
        predictions.items() & expected.items()
    ) > 0.98 * len(expected)
