"""Language identification using one-vs-rest kernel ridge regression with a string kernel.

The Nyström method restricts the solution to the span of a few landmark texts. Tasks then only aggregate kernel
values against the landmarks, and the resulting linear system has one equation per landmark.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from spendloom.llm.arrays import iter_text_slices
from spendloom.llm.spectrum_kernel import NUM_FEATURES, SINGLE_PASSAGE_CHARS, Passages
from spendloom.llm.tasks import sum_partition_arrays, map_text_batches
from spendloom.scaling.groups import top_n_per_group
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint_to_parquet

UNDETERMINED = "und"

# Training texts are augmented with excerpts of these lengths, so that short texts are recognised too.
_EXCERPT_CHARS = (12, 40, 160)


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained classifier with one column of n-gram weights per language.

    The weights are the landmark vectors multiplied by their coefficients. Multiplying by the weights is equivalent
    to evaluating the kernel against every landmark and applying the coefficients, at a fraction of the cost.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Predict each text's language and score from the mean of its passage scores, weighted by letter count."""
        passages = Passages(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            scores,
            passages.text_of,
            passages.times(self.weights) * passages.letters[:, None],
        )
        letter_counts = np.bincount(passages.text_of, passages.letters)
        return {
            "lang_pred": np.where(
                letter_counts > 0,
                np.array(self.languages, object)[scores.argmax(axis=1)],
                UNDETERMINED,
            ),
            "score": np.clip(scores.max(axis=1) / np.maximum(letter_counts, 1), 0, 1),
        }


def fit_classifier(
    labelled: DataFrame,
    *,
    texts_per_language: int = 1000,
    landmarks: int = 512,
    ridge: float = 0.1,
    text: str = "text",
    label: str = "lang",
) -> LanguageClassifier:
    """Fit a classifier on at most ``texts_per_language`` distinct texts per label, sampled by hash.

    Rows with a null label or no letters are ignored. If no rows remain, the classifier always predicts ``und``.
    Any number of labels is supported: each gets at least one of the ``landmarks`` and adds 64 KB to the
    classifier, which is sent to every task.
    """
    sample = _sample_per_language(
        labelled.select(col(label).alias("lang"), col(text).alias("text")),
        texts_per_language,
    )
    languages = sorted(lang for (lang,) in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageClassifier(
            (UNDETERMINED,), np.zeros((NUM_FEATURES, 1), np.float32)
        )

    examples = _with_excerpts(sample)
    # Send the landmarks to tasks as text, which is far smaller than their vectors.
    landmark_texts = _select_landmarks(examples, max(landmarks, len(languages)))
    num_landmarks = len(landmark_texts)
    classes = np.array(languages, object)
    shape = (num_landmarks, num_landmarks + len(languages))

    def accumulate_normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        basis = Passages(landmark_texts).vectors().T
        sums = np.zeros(shape)
        for batch in batches:
            labels = batch["lang"].to_numpy(zero_copy_only=False)
            for texts in iter_text_slices(batch["text"]):
                passages = Passages(texts)
                kernels = (
                    passages.times(basis).astype(float)
                    * (passages.letters > 0)[:, None]
                )
                sums += kernels.T @ np.hstack(
                    [kernels, labels[passages.text_of, None] == classes]
                )
                labels = labels[len(texts) :]
        return sums

    sums = sum_partition_arrays(
        examples.select("lang", "text"), accumulate_normal_equations, shape
    )
    basis = Passages(landmark_texts).vectors().T
    # Diagonal jitter keeps the system non-singular when there are duplicate landmarks.
    penalty = ridge * (basis.T @ basis + 1e-3 * np.eye(num_landmarks))
    coefficients = np.linalg.solve(
        sums[:, :num_landmarks] + penalty, sums[:, num_landmarks:]
    )
    # Quantise to multiples of a power of two, which sum exactly, so a text's score does not depend on its batch.
    return LanguageClassifier(
        tuple(languages),
        np.rint(basis @ coefficients.astype(np.float32) * 2**14) / 2**14,
    )


def identify_languages(
    docs: DataFrame, classifier: LanguageClassifier, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the highest regression score clipped to [0, 1].

    Predictions depend only on the text, which is never truncated. A null text or one with no letters gets ``und``
    and a score of 0. Ties go to the language that sorts first.
    """
    return map_text_batches(
        docs, text, classifier.predict, "lang_pred string, score double"
    )


def has_letter(text: str) -> Column:
    """Check whether the text contains a Unicode letter, which is required to identify a language."""
    return col(text).rlike(r"\p{L}")


def _sample_per_language(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample each language's distinct texts with the lowest hashes, ranked in ``place``, shuffling only those texts."""
    valid_texts = labelled.filter(isnotnull("lang") & has_letter("text")).withColumn(
        "draw", xxhash64("text")
    )
    hashes = checkpoint_to_parquet(valid_texts.select("lang", "draw").distinct())
    language_counts = LookupTable(hashes.groupBy("lang").count())
    # Hashes are uniformly distributed, so estimating rank from the hash value prunes nearly all rows before ranking.
    estimated_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    candidates = (
        language_counts.join(hashes, ["lang"])
        .filter(estimated_rank <= limit + 6 * limit**0.5 + 20)
        .drop("count")
    )
    sampled_hashes = LookupTable(
        top_n_per_group(candidates, limit, [col("draw")], ["lang"])
    )
    texts = sampled_hashes.join(valid_texts, ["lang", "draw"]).distinct()
    return checkpoint_to_parquet(
        texts.repartition(labelled.sparkSession.sparkContext.defaultParallelism, "draw")
    )


def _with_excerpts(sample: DataFrame) -> DataFrame:
    excerpts = (
        col("text").substr(
            1 + pmod("draw", greatest(length("text") - num_chars, lit(1))),
            lit(num_chars),
        )
        for num_chars in _EXCERPT_CHARS
    )
    return sample.select(
        "lang",
        "place",
        "draw",
        posexplode(array(*excerpts, "text")).alias("excerpt", "text"),
    )


def _select_landmarks(examples: DataFrame, num_landmarks: int) -> pa.ChunkedArray:
    """Select up to ``num_landmarks`` examples round-robin by language, picking one passage from each by hash."""
    num_passages = ceil(length("text") / SINGLE_PASSAGE_CHARS)
    num_chars = ceil(length("text") / num_passages)
    passage = col("text").substr(1 + pmod("draw", num_passages) * num_chars, num_chars)
    return (
        examples.orderBy("place", desc("excerpt"), "lang")
        .limit(num_landmarks)
        .select(passage)
        .toArrow()
        .column(0)
    )
