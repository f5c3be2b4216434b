"""Query entry points that take ``(spark, data_dir)`` and run a corpus operator over its full input table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    try_sum,
)

from spendloom.llm import (
    bpe,
    html_extraction,
    language_id,
    language_model,
    mixing,
    quality,
    sharding,
    vector_codes,
)
from spendloom.llm.bpe_transducer import Vocabulary
from spendloom.llm.columns import hash_fold, columns_except, word_count
from spendloom.llm.decontamination import BenchmarkContamination
from spendloom.llm.embedding_dedup import EmbeddingSimilarityGraph
from spendloom.llm.jaccard_join import JaccardJoin
from spendloom.llm.positional_index import PositionalIndex
from spendloom.llm.tables import read_corpus_table, read_documents
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import new_scratch_dir, checkpoint_to_parquet

SHARD_BYTES = 16 * 2**20
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges (cosine similarity >= 0.95), its connected component and whether to keep it."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return EmbeddingSimilarityGraph(vectors).components().drop("embedding")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on a 90% split. Null IDs are in neither split."""
    docs = read_documents(spark, data_dir, "doc_id", "text").withColumn(
        "held_out", hash_fold("doc_id", 10) == 0
    )
    model = language_model.train_language_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = language_model.score_texts(docs, model, keep_text=False)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 16 MiB of text, and return each document's shard assignment."""
    sharded = sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARD_BYTES
    )
    return sharding.write_shards(sharded, new_scratch_dir(spark, "shards")).select(
        "doc_id", "n_bytes", "shard", "depth"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with checksums of the token IDs and the decoded text."""
    return bpe.encode(
        _texts(spark, data_dir), load_standard_vocabulary(), decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), "size")
    return mix.documents().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.75 over five-word shingles."""
    return JaccardJoin(_texts(spark, data_dir)).components().drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    labelled = html_extraction.label_pages_from_markup(pages).union(
        html_extraction.generate_synthetic_pages(spark)
    )
    return html_extraction.extract_text(
        pages, html_extraction.train_extractor(labelled)
    ).drop("html")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on a 75% split. Null IDs are in neither split."""
    docs = _texts(spark, data_dir, "lang").withColumn(
        "held_out", hash_fold("doc_id", 4) == 2
    )
    classifier = language_id.fit_classifier(docs.filter(~col("held_out")))
    return language_id.identify_languages(docs.drop("lang"), classifier).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, using per-language cutoffs calibrated on the labels."""
    docs = _texts(spark, data_dir, "lang")
    cutoffs = quality.calibrate(docs, read_corpus_table(spark, data_dir, "labels"))
    evaluated = quality.apply_rules(docs, cutoffs).drop("text", "lang")
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return evaluated.select(*leading_cols, *columns_except(evaluated, leading_cols))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and checksum the matched item IDs."""
    index = PositionalIndex.build(
        read_documents(spark, data_dir, "doc_id", "text"), keep_text=False
    )
    contamination = BenchmarkContamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.documents().select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite vector's four-byte code, quantization error, per-label total error and codebook checksum."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = vector_codes.train_codebooks(vectors)
    finite_vectors = vectors.filter(vector_codes.is_finite("embedding"))
    encoded = checkpoint_to_parquet(
        vector_codes.encode(finite_vectors, codebooks).drop("embedding")
    )
    label_errors = LookupTable(
        encoded.groupBy("label").agg(try_sum("error").alias("label_error"))
    )
    return label_errors.join(encoded, ["label"], null_safe=True).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.checksum()).alias("codebooks_sha256"),
    )


def _texts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *more
    )
