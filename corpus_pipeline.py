"""Corpus pipeline from raw documents to token ids: quality rules, language ID, deduplication, source mixing and BPE.

Each stage consumes the output of the previous one. All but the last preserve the input columns, regardless of their
names. Every stage processes texts without truncation and returns an empty result for empty input. Each result is
checkpointed to Parquet, so an interrupted run loses at most one stage.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from spendloom.llm import bpe, language_id, mixing, quality
from spendloom.llm.columns import pack_columns, unpack_columns, word_count
from spendloom.llm.jaccard_join import JaccardJoin
from spendloom.llm.ordering import with_stored_position
from spendloom.llm.queries import (
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
    load_standard_vocabulary,
)
from spendloom.llm.tables import read_corpus_table
from spendloom.scaling.scratch import new_scratch_dir
from spendloom.session import build_session
from spendloom.sources.export_files import fingerprint
from spendloom.sources.folders import Folder
from spendloom.sources.inputs import table_path
from spendloom.sources.stored import StoredTable

MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, calibrated on the labels table in ``sf_dir``.

    Null, empty and short texts are dropped, and long texts are evaluated in full. Without labels, only the base rules
    apply. Duplicate rows are kept or dropped together, and empty input yields an empty result.
    """
    packed_df = _pack_with_columns(docs, "doc_id", "text", "lang")
    cutoffs = quality.calibrate(packed_df, read_corpus_table(spark, sf_dir, "labels"))
    return unpack_columns(quality.apply_rules(packed_df, cutoffs).filter("kept"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents confidently classified as any language found in ``lang``, regardless of their own label.

    Null texts and texts without letters are dropped. If no document is labeled, no classifier can be trained and all
    other documents are kept. Long texts are scored on all their passages. Duplicate rows are kept or dropped together,
    and empty input yields an empty result.
    """
    packed_df = _pack_with_columns(docs, "text", "lang")
    model = language_id.fit_classifier(packed_df)
    if model.languages == (language_id.UNDETERMINED,):
        return unpack_columns(packed_df.filter(language_id.has_letter("text")))
    return unpack_columns(
        language_id.identify_languages(packed_df, model).filter(
            col("score") >= MIN_LANGUAGE_SCORE
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id from each group.

    Null texts and texts without words are never treated as duplicates. Long texts are compared in full, null ids
    sort last, and empty input yields an empty result.
    """
    return JaccardJoin(docs).deduplicated()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources with weights 1, 2, 3 and return the documents in schedule order, each up to three times.

    Documents are never split: one that straddles the end of a source's last block is included if at least half of it
    falls inside. Null is treated as a regular source, null and empty texts are dropped, and duplicate rows count as
    separate documents.
    """
    return mixing.mix_documents(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), word_count("text")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding ``token_ids``, ``n_tokens``, ``lossless`` and ``slot``.

    ``lossless`` is true if the ids decode back to the text. ``slot`` is the row's position in storage order, which is
    also the training order. Null and empty texts have no tokens, long texts are not truncated, and duplicate rows are
    each encoded. Of the input columns, only ``doc_id``, ``lang`` and ``source`` are kept. Empty input yields an empty
    result.
    """
    indexed_df = with_stored_position(
        docs.select("doc_id", "lang", "source", "text"), "slot"
    )
    encoded_df = bpe.encode(indexed_df, load_standard_vocabulary(), decoded=True)
    is_lossless = col("decoded") == coalesce("text", lit(""))
    result_df = encoded_df.withColumns(
        {"n_tokens": size("token_ids").cast("long"), "lossless": is_lossless}
    )
    return result_df.drop("text", "decoded")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages from scratch on the documents in ``sf_dir``. Output files are deleted when the session ends."""
    scratch_dir = Folder(spark, new_scratch_dir(spark, "corpus"))
    try:
        return run_pending_stages(spark, sf_dir, scratch_dir.path)
    finally:
        scratch_dir.delete_on_exit()


def run_pending_stages(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run the remaining stages, resuming from the last checkpoint any session wrote to ``work_dir`` for this input.

    Each stage's output is committed atomically as a stored table named after the stage. If the input files or the
    stages have changed, all stages are rerun. A checkpoint written by this run is deleted as soon as the next one is
    committed, so at most two copies of the corpus are stored at a time.
    """
    run_id = _compute_run_id(spark, sf_dir)
    tables = [
        StoredTable(spark, f"{str(work_dir).rstrip('/')}/{name}") for name, _ in STAGES
    ]
    num_completed = max(
        (count for count, table in enumerate(tables, 1) if table.run_id() == run_id),
        default=0,
    )
    docs = (
        tables[num_completed - 1].read()
        if num_completed
        else read_corpus_table(spark, sf_dir, "documents")
    )
    for stage_index, (_, stage) in enumerate(STAGES[num_completed:], num_completed):
        tables[stage_index].replace(stage(spark, docs, sf_dir), run_id=run_id)
        docs = tables[stage_index].read()
        if stage_index:
            previous_table = tables[stage_index - 1]
            previous_table.drop_parts(previous_table.folders())
            previous_table.free_superseded()
    return docs


def _compute_run_id(spark: SparkSession, sf_dir: str) -> str:
    """Hash the input file fingerprints, stage names and stage settings into a run id."""
    fingerprints = [
        fingerprint(spark, table_path(sf_dir, name)) for name in ("documents", "labels")
    ]
    config = (
        [name for name, _ in STAGES],
        MIN_LANGUAGE_SCORE,
        SOURCE_WEIGHTS,
        TOKENIZER_FILE,
    )
    return hashlib.sha256(repr((fingerprints, config)).encode()).hexdigest()


def _pack_with_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Pack the input columns so an operator cannot overwrite them, and expose the named ones for it to use."""
    return pack_columns(docs, **{name: col(name) for name in names})


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the token ids")
    parser.add_argument(
        "--work-dir",
        help="folder for the stages' results, from which a stopped run goes on",
    )
    args, spark = parser.parse_args(), build_session()
    data_dir, work_dir = args.data_dir, args.work_dir
    tokens_df = (
        run_pending_stages(spark, data_dir, work_dir)
        if work_dir
        else run(spark, data_dir)
    )
    tokens_df.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
