"""Detect benchmark contamination in a training corpus using its positional index.

The index is built once and reused across benchmarks. Only DataFrame operations are used.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from spendloom.functions.columns import with_optimizer_barrier, or_zero
from spendloom.llm.columns import unpack_columns
from spendloom.llm.positional_index import (
    PositionalIndex,
    tokenize_for_index,
    phrase_key,
)
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint_to_parquet


class BenchmarkContamination:
    """Finds occurrences of benchmark n-grams in the indexed documents.

    An n-gram is ``width`` consecutive words of an item. A shorter item yields one n-gram, and text that is null or
    has no words yields none. ``slop`` is the number of extra words allowed within a match. Rows with the same
    ``key`` form one item; n-grams from rows with a null key are still matched but have no item id.
    """

    def __init__(
        self,
        index: PositionalIndex,
        items: DataFrame,
        *,
        width: int = 10,
        slop: int = 0,
        key: str = "item_id",
        text: str = "text",
    ):
        if width < 1:
            raise ValueError("A window has at least one word.")
        tokenized = with_optimizer_barrier(
            items.select(
                col(key).alias("item_id"), tokenize_for_index(text).alias("words")
            )
        )
        start_positions = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
        ngram_array = transform(
            start_positions, lambda start: F.slice("words", start, width)
        )
        ngrams = tokenized.select("item_id", explode(ngram_array).alias("words"))
        self._index = index
        self._owners = LookupTable(
            ngrams.select(phrase_key("words").alias("phrase"), "item_id").distinct()
        )
        self._found = checkpoint_to_parquet(index.occurrences(ngrams, slop))

    def matches(self) -> DataFrame:
        """Return one row per match: the document's stored columns, ``item_id``, and word range ``[start, end)``."""
        item_matches = (
            self._owners.join(self._found, ["phrase"])
            .select("doc", "item_id", "start", "end")
            .distinct()
        )
        return unpack_columns(
            self._index.documents().join(item_matches, "doc"), "item_id", "start", "end"
        )

    def documents(self) -> DataFrame:
        """Return every stored document with ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated``.

        ``n_hit`` counts the words covered by any match. ``spans`` lists the maximal runs of those words as ordered
        ``[start, end)`` ranges, and ``item_ids`` is sorted. Null or empty text has no words and is never
        contaminated, and an empty benchmark flags nothing. Duplicate rows are preserved.
        """
        item_matches = self._owners.join(
            self._found.select("doc", "phrase").distinct(), ["phrase"]
        )
        doc_items = item_matches.groupBy("doc").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        contamination = LookupTable(
            _merge_hit_spans(self._found).join(doc_items, "doc")
        )
        docs = contamination.join(self._index.documents(), ["doc"], "left").withColumns(
            {
                "n_hit": or_zero("n_hit"),
                "spans": coalesce("spans", array()),
                "item_ids": coalesce("item_ids", array()),
                "contaminated": isnotnull("n_hit"),
            }
        )
        return unpack_columns(
            docs, "n_words", "n_hit", "spans", "item_ids", "contaminated"
        )


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into ``spans`` per ``doc``. The window sees at most one row per word."""
    longest_matches = occurrences.groupBy("doc", "start").agg(F.max("end").alias("end"))
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        longest_matches.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
