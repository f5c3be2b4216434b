"""A positional inverted index with phrase and proximity search, using only DataFrame operations.

The index is partitioned by document: each task sorts the postings of its own documents by term and writes them as one
segment. Building it requires no shuffle, and even the most frequent term's posting list is spread across all segments.

A search starts from the two rarest terms of each phrase. Their posting lists are offset by the terms' distance in the
phrase and intersected, which leaves few false positives. The other terms' postings are read only for those documents.

Words and phrases are compared by 64-bit hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    signum,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from spendloom.functions.columns import ColumnOrName, with_optimizer_barrier
from spendloom.llm.columns import (
    ROW_COLUMN,
    ascii_lower,
    or_empty,
    pack_columns,
    drop_packed_column,
)
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint_to_parquet

# Matches runs of anything but ASCII control characters, spaces, punctuation and uppercase. Text is lowercased first.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize_for_index(text: ColumnOrName) -> Column:
    """Tokenize text into the words used by the index. Null text yields an empty array."""
    return regexp_extract_all(ascii_lower(or_empty(text)), lit(WORD_PATTERN), 0)


def phrase_key(words: ColumnOrName) -> Column:
    """Hash an array of words to the phrase key used by :meth:`PositionalIndex.occurrences`."""
    return xxhash64(words)


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index whose ``entries`` hold a ``term``, ``doc`` and ``position`` for every word of every document.

    Each document ends with a sentinel entry that has a null term and holds its stored columns. Every input row is a
    separate document, regardless of its id or text, and texts are indexed in full without truncation.
    """

    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        *,
        text: str = "text",
        keep_text: bool = True
    ) -> "PositionalIndex":
        """Index all documents, writing to the new directory ``path`` or, if omitted, to a session-scoped checkpoint.

        Document columns are stored with the index. The text column is stored only if ``keep_text`` is true.
        """
        packed = pack_columns(
            docs,
            doc=monotonically_increasing_id(),
            words=array_append(tokenize_for_index(text), None),
        )
        if not keep_text:
            packed = drop_packed_column(packed, text)
        tokens = packed.select(
            ROW_COLUMN, "doc", posexplode("words").alias("position", "word")
        )
        is_sentinel = isnull("word")
        segments = tokens.select(
            when(~is_sentinel, xxhash64("word")).alias("term"),
            "doc",
            "position",
            when(is_sentinel, col(ROW_COLUMN)).alias(ROW_COLUMN),
        ).sortWithinPartitions("term")
        if path is None:
            return cls(checkpoint_to_parquet(segments))
        segments.write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an index written to ``path`` by :meth:`build`."""
        return cls(spark.read.parquet(path))

    def postings(self) -> DataFrame:
        """Return one row per ``term`` occurrence, with its ``doc`` and zero-based ``position``."""
        return self.entries.filter(isnotnull("term")).select("term", "doc", "position")

    def documents(self) -> DataFrame:
        """Return each ``doc`` with its ``n_words`` and its stored columns packed in ``row``."""
        return self.entries.filter(isnull("term")).select(
            ROW_COLUMN, "doc", col("position").cast("long").alias("n_words")
        )

    def occurrences(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search for the arrays in ``words`` and return each match's ``phrase`` key, ``doc``, ``start`` and ``end``.

        Words must appear in order, with at most ``slop`` intervening words in total. Only the shortest match for each
        start position is returned, and ``end`` is exclusive. Phrases are deduplicated before searching, and empty
        phrases never match.
        """
        if slop < 0:
            raise ValueError("The slop cannot be negative.")
        terms = transform("words", lambda word: xxhash64(word)).alias("terms")
        unique_phrases = checkpoint_to_parquet(
            phrases.select(phrase_key("words").alias("phrase"), terms).distinct()
        )
        vocabulary = LookupTable(
            unique_phrases.select(explode("terms").alias("term")).distinct()
        )
        query_postings = vocabulary.join(self.postings(), ["term"], "left_semi")
        plans = LookupTable(
            _plan_phrase_queries(
                unique_phrases, LookupTable(query_postings.groupBy("term").count())
            )
        )
        seed_matches = plans.join(
            _find_seed_occurrences(self.postings(), plans.table, slop), ["seed"]
        )
        start = col("position") - col("offset") - col("shift")
        candidates = (
            _explode_shifts(seed_matches, slop)
            .select("phrase", "doc", start.alias("start"))
            .filter(col("start") >= 0)
        )
        return _verify_phrase_matches(
            checkpoint_to_parquet(candidates.distinct()),
            LookupTable(unique_phrases),
            query_postings,
            slop,
        )


def _plan_phrase_queries(phrases: DataFrame, frequencies: LookupTable) -> DataFrame:
    """Choose a ``seed`` for each ``phrase`` whose terms are all indexed: its two rarest terms and their ``distance``.

    Overlapping phrases often share a seed. In a single-word phrase, the term is paired with itself.
    """
    phrase_terms = phrases.select(
        "phrase",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    terms_by_frequency = (
        frequencies.join(phrase_terms, ["term"])
        .groupBy("phrase", "length")
        .agg(sort_array(collect_list(struct("count", "offset", "term"))).alias("terms"))
        .filter(size("terms") == col("length"))
    )
    rarest = get("terms", 0)
    second_rarest = coalesce(get("terms", 1), rarest)
    plans = with_optimizer_barrier(terms_by_frequency).select(
        "phrase",
        rarest["offset"].alias("offset"),
        rarest["term"].alias("rarest"),
        second_rarest["term"].alias("second"),
        (second_rarest["offset"] - rarest["offset"]).alias("distance"),
    )
    return plans.withColumn("seed", xxhash64("rarest", "second", "distance"))


def _find_seed_occurrences(
    postings: DataFrame, plans: DataFrame, slop: int
) -> DataFrame:
    """Return the ``doc`` and rarest-term ``position`` of each ``seed`` whose second term matches within ``slop``."""
    seeds = LookupTable(
        plans.select(
            col("rarest").alias("term"), "seed", "second", "distance"
        ).distinct()
    )
    second_terms = LookupTable(
        seeds.table.select(col("second").alias("term")).distinct()
    )
    second_offset = col("distance") + signum("distance").cast("int") * col("shift")
    expected_postings = _explode_shifts(seeds.join(postings, ["term"]), slop).select(
        "seed",
        "doc",
        col("position").alias("anchor"),
        col("second").alias("term"),
        (col("position") + second_offset).alias("position"),
    )
    matches = expected_postings.join(
        second_terms.join(postings, ["term"], "left_semi"),
        ["doc", "position", "term"],
        "left_semi",
    )
    return matches.select("seed", "doc", col("anchor").alias("position"))


def _verify_phrase_matches(
    candidates: DataFrame, phrases: LookupTable, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep candidate start positions where all terms of the phrase match in order, with non-decreasing shifts."""
    candidate_postings = LookupTable(candidates.select("doc").distinct()).join(
        postings, ["doc"], "left_semi"
    )
    phrase_terms = phrases.join(candidates, ["phrase"]).select(
        *candidates.columns,
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term")
    )
    expected_postings = (
        _explode_shifts(phrase_terms, slop)
        .filter((col("offset") > 0) | (col("shift") == 0))
        .withColumn("position", col("start") + col("offset") + col("shift"))
    )

    def extend_match(acc: Column, hit: Column) -> Column:
        is_next = (hit["offset"] == acc["offset"] + 1) & (hit["shift"] >= acc["shift"])
        return when(is_next, hit).otherwise(acc)

    initial_state = struct(lit(-1).alias("offset"), lit(0).alias("shift"))
    sorted_hits = sort_array(collect_list(struct("offset", "shift")))
    return (
        expected_postings.join(candidate_postings, ["doc", "position", "term"])
        .groupBy(*candidates.columns, "length")
        .agg(aggregate(sorted_hits, initial_state, extend_match).alias("reached"))
        .filter(col("reached.offset") == col("length") - 1)
        .select(
            *candidates.columns,
            (col("start") + col("length") + col("reached.shift")).alias("end")
        )
    )


def _explode_shifts(df: DataFrame, slop: int) -> DataFrame:
    """Repeat each row for every ``shift`` from 0 through ``slop``, the possible numbers of intervening words."""
    return df.withColumn(
        "shift", explode(lit(list(range(slop + 1)))) if slop else lit(0)
    )
