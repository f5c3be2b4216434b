"""An exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, VLDB 2012).

1. Exact duplicates are removed, and the distinct texts are hash-partitioned into blocks of bounded size.
2. Shingle counts are aggregated across blocks to order all shingles in the corpus from rarest to most frequent.
   Each shingle is shuffled once per block, regardless of how many texts contain it.
3. Texts with the same size and the same prefix in that order form a group. Groups that share a prefix shingle
   are paired, unless too few shingles remain to meet the threshold (:mod:`spendloom.llm.group_pairs`).
4. The remaining group pairs are expanded to member pairs, which are verified by set intersection.

Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from spendloom.functions.columns import or_zero
from spendloom.llm.columns import fingerprint, pack_columns, unpack_columns
from spendloom.llm.group_pairs import (
    candidate_pairs,
    meets_jaccard_threshold,
    passes_positional_filter,
)
from spendloom.llm.shingle_blocks import Block, corpus_totals, deduplicate_texts
from spendloom.llm.tasks import find_connected_components, configure_arrow_batch_size
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint_to_parquet

_ROW_OVERHEAD_BYTES = 64


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A document's shingles are the distinct sequences of ``width`` words in its full text, with A to Z lowercased. A
    shorter text is one shingle. A null text or one without words has no shingles and matches nothing, not even
    its exact duplicates. Every row is a separate document regardless of its id: ids only label the results, and
    null ids are skipped when choosing a label. A task holds about ``block_bytes`` of text, or one longer text.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        threshold: float = 0.75,
        width: int = 5,
        key: str = "doc_id",
        text: str = "text",
        block_bytes: int = 6 * 2**20,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._docs = pack_columns(
            docs,
            fingerprint=fingerprint(text),
            id=col(key).cast("long"),
            text=col(text),
        )
        self._texts = checkpoint_to_parquet(
            _compute_prefixes(self._docs, width, self._threshold, block_bytes)
        )
        self._members = self._texts.filter(col("n_shared") > 0).withColumn(
            "group", xxhash64("size", "prefix")
        )
        self._postings = checkpoint_to_parquet(_postings(self._members))

    def components(self) -> DataFrame:
        """Return the documents with ``n_shingles`` and ``component_id``, the smallest id in their connected component.

        ``first_id`` is the smallest id with identical text, which :meth:`pairs` uses to identify a document.
        """
        texts = self._texts_with_components()
        component_ids = LookupTable(
            texts.filter(col("n_shared") > 0)
            .groupBy("component")
            .agg(F.min("first_id").alias("name"))
        )
        labelled_texts = component_ids.join(texts, ["component"], "left").select(
            "fingerprint",
            "first_id",
            col("size").alias("n_shingles"),
            coalesce("name", "first_id").alias("name"),
        )
        component_id = when(col("n_shingles") > 0, col("name")).otherwise(col("id"))
        docs = (
            LookupTable(labelled_texts)
            .join(self._docs, ["fingerprint"])
            .withColumn("component_id", component_id)
        )
        return unpack_columns(docs, "n_shingles", "component_id", "first_id")

    def deduplicated(self) -> DataFrame:
        """Return exactly one row per component, the one with the smallest id, plus all documents without words."""
        texts = self._texts_with_components()
        first_text = F.min(
            struct(isnull("first_id"), "first_id", "fingerprint", "size")
        ).alias("first")
        representatives = LookupTable(
            texts.groupBy("component").agg(first_text).select("first.*")
        )
        should_keep = (col("size") == 0) | col("id").eqNullSafe(col("first_id"))
        retained_keys = LookupTable(
            representatives.join(
                self._docs.groupBy("fingerprint", "id").count(), ["fingerprint"]
            )
            .filter(should_keep)
            .select(
                "fingerprint",
                "id",
                ((col("count") > 1) & (col("size") > 0)).alias("repeated"),
            )
        )
        docs = retained_keys.join(
            self._docs, ["fingerprint", "id"], null_safe=True
        ).drop("text")
        # Only rows duplicated on both id and text are shuffled to break the tie.
        resolved_duplicates = (
            docs.filter("repeated")
            .groupBy("fingerprint")
            .agg(min_by("row", to_json("row")).alias("row"))
        )
        return unpack_columns(
            docs.filter(~col("repeated"))
            .select("row")
            .union(resolved_duplicates.select("row"))
        )

    def pairs(self) -> DataFrame:
        """Return every matching pair of distinct texts as ``id_a``, ``id_b`` and ``jaccard``.

        Each text is identified by its smallest id. The result grows quadratically with the largest cluster of
        near-duplicates; :meth:`components` does not.
        """
        singletons = self._members.withColumn("component", col("node"))
        return self._verified(self._candidates(singletons)).select(
            least("a.first_id", "b.first_id").alias("id_a"),
            greatest("a.first_id", "b.first_id").alias("id_b"),
            (col("overlap") / (col("a.size") + col("b.size") - col("overlap"))).alias(
                "jaccard"
            ),
        )

    def _texts_with_components(self) -> DataFrame:
        """Assign each text to its connected component.

        A few probes per text connect most clusters, so only the remaining cross-component pairs need verifying.
        """
        probe_edges = checkpoint_to_parquet(self._links(self._probes()))
        components = LookupTable(find_connected_components(probe_edges))
        remaining_edges = checkpoint_to_parquet(
            self._links(self._candidates(_with_components(self._members, components)))
        )
        if not remaining_edges.isEmpty():
            components = LookupTable(
                find_connected_components(probe_edges.union(remaining_edges))
            )
        return _with_components(self._texts, components)

    def _probes(self) -> DataFrame:
        """Pair each text with its group's leader, and a typical and an arbitrary leader sharing a prefix shingle."""

        def select_probe_target(leader_col: str) -> Column:
            is_candidate = (
                col(f"{leader_col}.node") != col("leader")
            ) & passes_positional_filter("bound", leader_col, self._threshold)
            return F.min(when(is_candidate, col(leader_col)))["node"]

        probe_targets = self._postings.groupBy("group").agg(
            array(
                F.min("leader"),
                select_probe_target("typical"),
                select_probe_target("arbitrary"),
            ).alias("nodes")
        )
        probes = self._members.select("group", "node").join(probe_targets, "group")
        return probes.select("node", explode(array_compact("nodes")))

    def _candidates(self, members: DataFrame) -> DataFrame:
        return candidate_pairs(members, self._postings, self._threshold)

    def _links(self, candidates: DataFrame) -> DataFrame:
        return self._verified(candidates).select("node_a", "node_b")

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the node pairs that meet the threshold, with their sets as ``a`` and ``b`` and their ``overlap``."""
        ordered = candidates.select(
            least(*candidates.columns), greatest(*candidates.columns)
        )
        pairs = (
            ordered.toDF("node_a", "node_b")
            .filter(col("node_a") != col("node_b"))
            .distinct()
        )
        for side in "ab":
            shingle_sets = self._members.select(
                "node", struct("first_id", "size", "shared")
            ).toDF(f"node_{side}", side)
            pairs = pairs.join(shingle_sets, f"node_{side}")
        with_overlap = pairs.withColumn(
            "overlap", size(array_intersect("a.shared", "b.shared")).cast("long")
        )
        return with_overlap.filter(
            meets_jaccard_threshold(col("overlap"), "a", "b", self._threshold)
        )


def _compute_prefixes(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return one row per distinct text; see :meth:`Block.prefixes`. The texts are shuffled once and read twice."""
    (total_bytes,) = docs.agg(
        or_zero(F.sum(or_zero(octet_length("text")) + _ROW_OVERHEAD_BYTES))
    ).first()
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    bucket_bits = (num_blocks - 1).bit_length()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from deduplicate_texts(pa.table(batch)).to_batches(max_chunksize=1000)

    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select("fingerprint", col("id").alias("first_id"), "text")
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    blocks = texts.mapInArrow(deduplicate_batches, texts.schema).withColumn(
        "block", block_id
    )
    block_counts = blocks.groupBy("block").applyInArrow(
        lambda rows: Block(rows, width, bucket_bits).tallies(),
        "block long, bucket long, shingles array<int>, counts array<int>",
    )
    corpus_counts = block_counts.groupBy("bucket").applyInArrow(
        corpus_totals, "block long, bucket long, counts array<int>"
    )
    return (
        blocks.groupBy("block")
        .cogroup(corpus_counts.groupBy("block"))
        .applyInArrow(
            lambda rows, counts: Block(rows, width, bucket_bits).prefixes(
                counts, threshold
            ),
            "fingerprint binary, first_id long, node long, size long, rarity double, "
            "prefix array<long>, n_shared long, shared array<long>",
        )
    )


def _postings(members: DataFrame) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle that also occurs in another text's prefix.

    A shared passage puts many shingles into the prefixes of the same set of groups. Only the first is kept, since
    the others produce no new pairs. Each row references two leaders of groups with its shingle: the most
    ``typical``, whose shingles are the most frequent, and an ``arbitrary`` one.
    """
    entries = (
        members.groupBy("group", "size", "n_shared", "prefix")
        .agg(count("*").alias("texts"), F.min(struct("rarity", "node")).alias("first"))
        .select(
            "group",
            "size",
            "n_shared",
            "texts",
            "first.*",
            posexplode("prefix").alias("position", "shingle"),
        )
        .withColumn("rest", col("n_shared") - col("position"))
    )
    shingles = LookupTable(
        entries.groupBy("shingle")
        .agg(
            F.sum("texts").alias("texts"),
            struct(bit_xor("group"), bit_xor(xxhash64("node"))).alias("holders"),
            F.max("rest").alias("rest"),
            F.min(struct("rarity", "node", "size", "rest")).alias("typical"),
            F.min(
                struct(
                    xxhash64("shingle", "node").alias("draw"), "node", "size", "rest"
                )
            ).alias("arbitrary"),
        )
        .filter(col("texts") > 1)
        .groupBy("holders")
        .agg(max_by(struct("shingle", "typical", "arbitrary"), "rest").alias("first"))
        .select("first.*")
    )
    return shingles.join(entries, ["shingle"]).select(
        "shingle",
        "group",
        col("node").alias("leader"),
        struct("size", "rest").alias("bound"),
        "typical",
        "arbitrary",
    )


def _with_components(texts: DataFrame, components: LookupTable) -> DataFrame:
    return components.join(texts, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )
