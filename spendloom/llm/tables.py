"""Readers for the corpus tables: ``documents``, ``labels``, ``embeddings``, ``pages`` and ``benchmark``."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.sources.folders import Folder
from spendloom.sources.inputs import table_path

_MIN_SPLIT_BYTES = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using the schema of its Parquet files, so pipelines can pass extra columns through."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns of ``documents`` for compute-heavy processing.

    If the table is too small for Spark to split, it is repartitioned to use all cores.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(*columns)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, table_path(data_dir, "documents")).size()
        < num_cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(num_cores) if is_small else docs
