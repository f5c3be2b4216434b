"""Tests for shard assignment, checked against recursive hash-prefix splitting, and for writing shards."""

from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql.functions import xxhash64

from spendloom.llm import queries
from spendloom.llm.sharding import assign_shards, write_shards
from tests.builders import make_df, spark_settings
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_and_check_collisions,
    read_table_rows,
    make_texts_df,
    with_colliding_columns,
)


def reference_shards(
    rows: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    """Return (doc_id, n_bytes, shard, depth) for each (doc_id, hash_bits, n_bytes) row."""
    if len(rows) <= 1 or sum(size for *_, size in rows) <= max_bytes:
        return [(doc_id, size, f"s{prefix}", len(prefix)) for doc_id, _, size in rows]
    buckets = (
        (child_prefix, [row for row in rows if row[1].startswith(child_prefix)])
        for child_prefix in (prefix + "0", prefix + "1")
    )
    return [
        assignment
        for child_prefix, bucket in buckets
        for assignment in reference_shards(bucket, max_bytes, child_prefix)
    ]


def test_splits_only_oversized_buckets_at_any_depth(spark, any_size):
    texts = [
        *EDGE_CASE_TEXTS,
        *("é" * (400 if i % 4 == 0 else i % 9) for i in range(400)),
    ]
    docs = make_texts_df(spark, texts)
    hashes = docs.select("doc_id", xxhash64("doc_id", "text")).collect()
    sizes = [len((text or "").encode()) for text in texts]
    expected = reference_shards(
        [
            (doc_id, f"{row_hash % 2**64:064b}", sizes[doc_id])
            for doc_id, row_hash in hashes
        ],
        1000,
    )
    rows = collect_and_check_collisions(
        assign_shards(with_colliding_columns(docs, "shard", "depth"), 1000)
    )
    assert sorted(
        (row.doc_id, row.n_bytes, row.shard, row.depth) for row in rows
    ) == sorted(expected)
    assert max(row.depth for row in rows) > 12


def test_table_at_size_limit_fits_in_one_shard(spark):
    assert_rows(
        assign_shards(make_texts_df(spark, ["12345"] * 4), 20)
        .select("shard", "depth")
        .distinct(),
        [("s", 0)],
    )


def test_duplicate_rows_exceeding_size_limit_use_overflow_shards(spark, as_if_huge):
    rows = [(None, "0123456789")] * 95 + [(doc_id, "abc") for doc_id in range(50)]
    sizes = defaultdict(int)
    duplicate_counts = Counter()
    for row in assign_shards(
        make_df(spark, rows, "doc_id long, text string"), 105
    ).collect():
        sizes[row.shard] += row.n_bytes
        duplicate_counts[row.shard] += row.doc_id is None
    assert max(sizes.values()) <= 105 and sum(sizes.values()) == 1100
    assert sorted((+duplicate_counts).values()) == [5] + [10] * 9


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    sharded = assign_shards(make_texts_df(spark, [None, *["some text"] * 40]), 100)
    assert_rows(write_shards(sharded, str(tmp_path / "shards")), sharded.collect())
    assert {
        len(list(shard_dir.glob("*.parquet")))
        for shard_dir in Path(tmp_path, "shards").glob("shard=*")
    } == {1}


def test_write_tasks_scale_with_shard_count_regardless_of_shuffle_partitions(
    spark, tmp_path
):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_shards(
            assign_shards(make_texts_df(spark, ["0123456789"] * 300), 100),
            str(tmp_path / "shards"),
        )
    files_by_task = Counter(
        file.name.split("-")[1] for file in tmp_path.rglob("*.parquet")
    )
    assert files_by_task.total() >= 30 and max(files_by_task.values()) <= 8


def test_writes_empty_input_and_zero_byte_rows(spark, tmp_path):
    for texts in ([], [None, ""]):
        written = write_shards(
            assign_shards(make_texts_df(spark, texts), 100),
            str(tmp_path / str(len(texts))),
        )
        assert_rows(written.select("shard"), [("s",)] * len(texts))


def test_shards_match_reference_on_realistic_documents(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(queries, "SHARD_BYTES", 2**17)
    sizes = {
        doc["doc_id"]: len(doc["text"].encode())
        for doc in read_table_rows(medium_dir, "documents")
    }
    hashes = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", xxhash64("doc_id", "text")
    )
    expected = reference_shards(
        [
            (doc_id, f"{row_hash % 2**64:064b}", sizes[doc_id])
            for doc_id, row_hash in hashes.collect()
        ],
        2**17,
    )
    assert_rows(queries.document_shards(spark, medium_dir), expected)
    assert len({shard for _, _, shard, _ in expected}) > 8
