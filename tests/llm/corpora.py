"""Helpers for building small test corpora. All texts, including the deliberately corrupted ones, are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.builders import make_df, write_parquet

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one\0",
    "École école ÉCOLE",
    "no\xa0break and\x1cother\x85spaces",
    "開発 😀 é",
    "x" * 70_000,
    "x" * 69_999 + "y",
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """
    row id key hash number draw count node component group block slot bucket vector fingerprint content words
    stratum weight directory _slice _right_fingerprint a.b
""".split()


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random text with twelve words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)
    )
    return "".join(
        word + (" " if position % 12 else ".\n")
        for position, word in enumerate(words, 1)
    ).strip()


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts, using each text's index as its ``doc_id``."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add sentinel columns named after internal columns and the uppercased ``output_columns``."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in (*COLLIDING_COLUMN_NAMES, *map(str.upper, output_columns))
        ),
    )


def collect_and_check_collisions(result: DataFrame) -> list:
    """Collect the rows, asserting that sentinel columns are unchanged and column names are unique ignoring case."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = result.collect()
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMN_NAMES)
    return rows


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(
            data_dir / f"{name}.parquet",
            tables.get(name, []),
            StructType.fromDDL(schema),
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def reference_component_ids(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node_id: {node_id} for node_id in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node_id: min(component) for node_id, component in components.items()}
