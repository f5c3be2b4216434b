"""Document quality rules with thresholds calibrated to bound the false rejection rate.

Each rule compares a ratio with a nominal limit, and one *tolerance* per stratum scales all limits together.
Tolerances are validated on labelled documents using the Learn-then-Test procedure (Angelopoulos et al.,
2021). Rules and candidate tolerances are fixed in advance, so every labelled document serves as holdout data.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    size,
    struct,
    try_divide,
    when,
)

from spendloom.functions.columns import or_zero
from spendloom.llm.columns import pack_columns, unpack_columns
from spendloom.llm.quality_signals import SIGNALS, measure
from spendloom.llm.tasks import map_text_batches
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint_to_parquet

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Candidate tolerances, ordered from most lenient to strictest.
TOLERANCES = tuple(2 ** (step / 8) for step in range(24, -9, -1))


@dataclass(frozen=True)
class Rule:
    """A check on the ratio of two signals. A document fails if the ratio exceeds ``limit`` times the tolerance."""

    numerator: str
    denominator: str
    limit: float


RULES = {
    "symbols": Rule("n_symbols", "n_words", 0.1),
    "exclamations": Rule("n_exclamations", "n_words", 0.2),
    "capitals": Rule("n_capitals", "word_chars", 0.3),
    "echoes": Rule("n_echo_words", "n_words", 0.2),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", 0.7),
    "long_words": Rule("word_chars", "n_words", 12),
    "short_words": Rule("n_words", "word_chars", 0.4),
}


@dataclass(frozen=True)
class Cutoffs:
    """Calibrated thresholds returned by :func:`calibrate`.

    ``strata`` has one row per labelled ``stratum``: its ``tolerance``, whether it was ``pooled``, and the
    supporting test statistics ``good_documents``, ``false_rejections`` and ``p_value``.
    """

    strata: LookupTable
    pooled_tolerance: float
    stratum: str
    text: str
    rules: Mapping[str, Rule]


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    *,
    risk: float = 0.05,
    error_rate: float = 0.05,
    stratum: str = "lang",
    key: str = "doc_id",
    text: str = "text",
    rules: Mapping[str, Rule] = RULES,
) -> Cutoffs:
    """Calibrate each stratum's tolerance on the documents with a ``quality`` of 1 or 0 in ``labels``.

    With probability at least ``1 - error_rate``, the rules reject at most a fraction ``risk`` of the good
    documents that pass the base rules, in all strata simultaneously. Tolerances are tested in a fixed sequence
    with exact binomial tests and a Bonferroni correction across strata. Among the tolerances that pass, the one
    with the fewest misclassified documents is selected; ties go to the one closest to 1.

    Null is treated as its own stratum. Strata with too few good documents for any test to pass are pooled, and
    the guarantee holds for the pool as a whole. If no tolerance passes (e.g. without labels), the tolerance is
    infinite and only the base rules apply. Null keys and labels are ignored; conflicting labels resolve to good.
    """
    labels_by_key = labels.where(isnotnull("quality")).groupBy(col(key).alias("key"))
    keyed_docs = docs.select(
        col(key).alias("key"), col(stratum).alias("stratum"), col(text).alias("text")
    )
    holdout = LookupTable(
        labels_by_key.agg(bool_or(col("quality") == 1).alias("good"))
    ).join(keyed_docs, ["key"])
    levels_passed = size(
        F.filter(lit(list(TOLERANCES)), lambda tolerance: col("severity") <= tolerance)
    )
    level_counts = checkpoint_to_parquet(
        _with_quality_metrics(holdout, rules)
        .where(~col("base_failed"))
        .groupBy("stratum", levels_passed.alias("levels_passed"))
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )

    good_counts = level_counts.groupBy("stratum").agg(F.sum("good").alias("good"))
    min_sample_size = math.log(error_rate / max(good_counts.count(), 1)) / math.log1p(
        -risk
    )
    is_pooled = col("good") < min_sample_size
    test_group = struct(
        is_pooled.alias("pooled"), when(~is_pooled, col("stratum")).alias("stratum")
    )
    test_groups = LookupTable(good_counts.select("stratum", test_group.alias("test")))
    significance = error_rate / max(
        test_groups.table.select("test").distinct().count(), 1
    )

    @pandas_udf(
        "tolerance double, good_documents long, false_rejections long, p_value double"
    )
    def choose_tolerance_udf(histograms: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [
                _choose_tolerance(pd.DataFrame(list(rows)), risk, significance)
                for rows in histograms
            ]
        )

    group_tolerances = LookupTable(
        test_groups.join(level_counts, ["stratum"], null_safe=True)
        .groupBy("test", "levels_passed")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .groupBy("test")
        .agg(
            choose_tolerance_udf(
                collect_list(struct("levels_passed", "good", "bad"))
            ).alias("choice")
        )
    )
    strata = LookupTable(
        group_tolerances.join(test_groups.table, ["test"]).select(
            "stratum", "test.pooled", "choice.*"
        )
    )
    (pooled_tolerance,) = strata.table.where("pooled").agg(F.max("tolerance")).first()
    return Cutoffs(strata, pooled_tolerance or math.inf, stratum, text, rules)


def apply_rules(docs: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Add the signals, ``base_failed``, ``kept``, the applied ``tolerance``, ``severity`` and ``failed_rule``.

    A text fails the base rules if it has fewer than 20 words (including null or empty text) or over 30% of its
    words are in repeated n-grams. Severity is the largest rule ratio relative to its nominal limit. A document is
    kept if it passes the base rules and its severity does not exceed its stratum's tolerance; unlabelled strata
    use the pooled tolerance. Texts are never truncated, and duplicate rows get the same result.
    """
    with_metrics = _with_quality_metrics(
        pack_columns(docs, stratum=col(cutoffs.stratum), text=col(cutoffs.text)),
        cutoffs.rules,
    )
    exceeds_tolerance = col("severity") > col("tolerance")
    evaluated = (
        cutoffs.strata.join(with_metrics, ["stratum"], "left", null_safe=True)
        .withColumn("tolerance", coalesce("tolerance", lit(cutoffs.pooled_tolerance)))
        .withColumn(
            "failed_rule",
            when(col("base_failed"), "base").when(exceeds_tolerance, col("worst_rule")),
        )
        .withColumn("kept", isnull("failed_rule"))
    )
    return unpack_columns(
        evaluated,
        *SIGNALS,
        "base_failed",
        "kept",
        "tolerance",
        "severity",
        "failed_rule",
    )


def _with_quality_metrics(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    signals = map_text_batches(
        df, "text", measure, ", ".join(f"{name} long" for name in SIGNALS)
    )
    severities = (
        struct(
            (or_zero(try_divide(rule.numerator, rule.denominator)) / rule.limit).alias(
                "severity"
            ),
            lit(name).alias("rule"),
        )
        for name, rule in rules.items()
    )
    worst = array_max(array(*severities))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return signals.withColumns(
        {
            "base_failed": base_failed,
            "severity": worst["severity"],
            "worst_rule": worst["rule"],
        }
    )


def _choose_tolerance(
    histogram: pd.DataFrame, risk: float, significance: float
) -> dict:
    """Select the passing tolerance with the fewest misclassifications, given document counts by ``levels_passed``."""
    good, bad = (
        np.bincount(histogram.levels_passed, histogram[label], len(TOLERANCES) + 1)
        for label in ("good", "bad")
    )
    n_good = int(good.sum())
    good_rejected = np.cumsum(good).astype(int)
    bad_rejected = np.cumsum(bad)
    candidates = []
    for level, tolerance in enumerate(TOLERANCES):
        p_value = binomial_cdf(good_rejected[level], n_good, risk)
        if p_value > significance:
            break
        candidates.append(
            (
                good_rejected[level] - bad_rejected[level],
                abs(math.log(tolerance)),
                tolerance,
                good_rejected[level],
                p_value,
            )
        )
    *_, tolerance, false_rejections, p_value = min(
        candidates, default=(math.inf, 0, math.nan)
    )
    return {
        "tolerance": tolerance,
        "good_documents": n_good,
        "false_rejections": false_rejections,
        "p_value": p_value,
    }


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact probability ``P(X <= successes)`` for ``X ~ Binomial(trials, probability)``."""
    counts = np.arange(1, successes + 1)
    log_ratios = np.log(
        (trials - counts + 1) / counts * probability / (1 - probability)
    )
    return float(
        np.exp(
            np.logaddexp.reduce(
                np.cumsum([trials * math.log1p(-probability), *log_ratios])
            )
        )
    )
