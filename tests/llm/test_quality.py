"""Tests for exact quality signals and the risk bound of calibrated cutoffs. Low-quality texts are synthetic."""

import math
import random
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from spendloom.llm import queries, queries_sql
from spendloom.llm.quality import (
    RULES,
    TOLERANCES,
    _choose_tolerance,
    apply_rules,
    binomial_cdf,
    calibrate,
)
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    collect_and_check_collisions,
    generate_text,
    read_table_rows,
    with_colliding_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def sql_base_signals(docs: pa.Table) -> list[tuple]:
    with duckdb.connect() as conn:
        return sorted(
            conn.register("documents", docs)
            .sql(queries_sql.BASE_QUALITY_SIGNALS)
            .fetchall()
        )


def reference_signals(text: str | None) -> tuple:
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    signals = (
        len(words),
        len(b"".join(words).decode()),
        sum(map(raw.count, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *signals,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def reference_tolerance(
    severities: list[float], labels: list[bool], significance: float
) -> float:
    """Find the best tolerance by brute force, from the most lenient until one fails the binomial test."""
    candidates = [(math.inf, 0, math.inf)]
    n_good = sum(labels)
    for tolerance in TOLERANCES:
        predictions = [severity <= tolerance for severity in severities]
        false_rejections = sum(
            label and not accepted for label, accepted in zip(labels, predictions)
        )
        if (
            sum(
                math.comb(n_good, n) * 0.05**n * 0.95 ** (n_good - n)
                for n in range(false_rejections + 1)
            )
            > significance
        ):
            break
        n_errors = sum(
            label != accepted for label, accepted in zip(labels, predictions)
        )
        candidates.append((n_errors, abs(math.log(tolerance)), tolerance))
    return min(candidates)[-1]


def test_cutoffs_match_brute_force_reference(spark):
    rng, rows = random.Random(1), []
    for lang, mean_symbols, good_fraction in (
        ("plain", 2, 0.8),
        ("marked up", 6, 0.4),
        ("code", 40, 0.7),
    ):
        for is_good in rng.choices(
            [True, False], [good_fraction, 1 - good_fraction], k=500
        ):
            rows.append(
                (
                    lang,
                    is_good,
                    int(rng.expovariate(1 / mean_symbols / (1 if is_good else 4))),
                )
            )
    docs = [
        (doc_id, generate_text(doc_id, 47) + "#" * n_symbols, lang, None)
        for doc_id, (lang, _, n_symbols) in enumerate(rows)
    ]
    docs = make_df(spark, docs, SCHEMAS["documents"])
    labels = [(doc_id, int(row[1])) for doc_id, row in enumerate(rows)]
    cutoffs = calibrate(
        docs,
        make_df(spark, labels, SCHEMAS["labels"]),
        rules={"symbols": RULES["symbols"]},
    )
    expected = {
        lang: reference_tolerance(
            *zip(
                *(
                    (n / 47 / 0.1, is_good)
                    for doc_lang, is_good, n in rows
                    if doc_lang == lang
                )
            ),
            0.05 / 3,
        )
        for lang in ("plain", "marked up", "code")
    }
    assert (
        dict(cutoffs.strata.table.select("stratum", "tolerance").collect()) == expected
    )
    assert len(set(expected.values())) == 3 and expected["code"] == math.inf


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 0), (0, 59), (3, 200), (40, 1000), (10, 10)]
)
def test_binomial_cdf_matches_direct_sum(successes, trials):
    expected = sum(
        math.comb(trials, count) * 0.05**count * 0.95 ** (trials - count)
        for count in range(successes + 1)
    )
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(expected, rel=1e-9)


def test_cutoffs_respect_risk_bound_even_when_stricter_ones_reduce_errors():
    rng = np.random.default_rng(1)
    levels = np.arange(len(TOLERANCES) + 1)
    n_violations = 0
    risks = []
    level_probs = np.append(
        np.full(len(TOLERANCES), 0.006), 1 - 0.006 * len(TOLERANCES)
    )
    for _ in range(400):
        histogram = pd.DataFrame(
            {
                "levels_passed": levels,
                "good": rng.multinomial(500, level_probs),
                "bad": 50,
            }
        )
        risks.append(
            0.006
            * np.sum(
                np.array(TOLERANCES)
                >= _choose_tolerance(histogram, 0.05, 0.1)["tolerance"]
            )
        )
        n_violations += risks[-1] > 0.05
    assert n_violations <= 0.1 * 400 and np.median(risks) > 0.025


def test_calibrates_per_stratum_and_pools_small_strata(spark, any_size):
    groups = [
        ("code", 1, 9, 120),
        ("code", 0, 21, 20),
        (None, 1, 0, 120),
        (None, 0, 9, 20),
    ]
    groups += [("a", 1, 0, 60), ("b", 1, 0, 60)]
    rows = [
        (lang, label, n_symbols)
        for lang, label, n_symbols, count in groups
        for _ in range(count)
    ] + [("new", None, 9)]
    docs = [
        (doc_id, generate_text(doc_id, 30) + "#" * n_symbols, lang, None)
        for doc_id, (lang, _, n_symbols) in enumerate(rows)
    ]
    labels = [(doc_id, label) for doc_id, (_, label, _) in enumerate(rows)] + [
        (0, 1),
        (0, 0),
        (None, 1),
    ]
    docs = make_df(spark, docs, SCHEMAS["documents"])
    cutoffs = calibrate(docs, make_df(spark, labels, SCHEMAS["labels"]))
    assert_rows(
        cutoffs.strata.table.drop("p_value"),
        [
            (*stratum, 120, 0)
            for stratum in (
                ("code", False, 2 ** (13 / 8)),
                (None, False, 1),
                ("a", True, 1),
                ("b", True, 1),
            )
        ],
    )
    expected = [
        (doc_id, None if label else "symbols")
        for doc_id, (_, label, _) in enumerate(rows)
    ]
    assert_rows(apply_rules(docs, cutoffs).select("doc_id", "failed_rule"), expected)


def test_only_base_rules_apply_without_labels_on_edge_case_long_and_duplicate_texts(
    spark,
):
    repeated_span = generate_text(1, 9)
    at_threshold, above_threshold = (
        f"{repeated_span} {generate_text(2, n_words)} {repeated_span}"
        for n_words in (42, 41)
    )
    texts = [
        at_threshold,
        above_threshold,
        generate_text(3, 20) + "#" * 500,
        generate_text(3, 19),
    ]
    texts += ["a\n\n \na\n \na\r\na", "ha " * 9, generate_text(4, 20_000)]
    docs = make_df(
        spark,
        [
            (doc_id, text, None, None)
            for doc_id, text in enumerate(texts + EDGE_CASE_TEXTS)
        ],
        SCHEMAS["documents"],
    )
    cutoffs = calibrate(docs, make_df(spark, [], SCHEMAS["labels"]))
    rows = collect_and_check_collisions(
        apply_rules(
            with_colliding_columns(docs.union(docs), "kept", "n_words"), cutoffs
        )
    )
    assert sorted(tuple(row[name] for name in BASE_COLUMNS) for row in rows) == sorted(
        sql_base_signals(docs.toArrow()) * 2
    )
    assert all(
        tuple(row[name] for name in BASE_COLUMNS[1:]) == reference_signals(row.text)
        for row in rows
    )
    assert {row.doc_id for row in rows if row.kept} == {0, 2, 6}


def test_quality_filter_agrees_with_labels_on_realistic_documents(spark, medium_dir):
    result = queries.quality_verdicts(spark, medium_dir)
    docs = read_table_rows(medium_dir, "documents")
    expected = sql_base_signals(pa.Table.from_pylist(docs))
    assert expected == sorted(
        (doc["doc_id"], *reference_signals(doc["text"])) for doc in docs
    )
    assert_rows(result.select(*BASE_COLUMNS), expected)
    labelled = (
        result.where("NOT base_failed")
        .toPandas()
        .merge(pd.DataFrame(read_table_rows(medium_dir, "labels")))
    )
    pass_rates = labelled.groupby("quality").kept.mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
