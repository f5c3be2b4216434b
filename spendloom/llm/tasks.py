"""Helpers that operators use to run NumPy computations on Spark."""

import math
import pickle
from collections.abc import Callable, Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    floor,
    inline,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendloom.llm.arrays import SLICE_BYTES, label_components, iter_text_slices
from spendloom.llm.columns import columns_except, quoted
from spendloom.scaling.components import connected_components

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_SIZE = 2**16
_FAN_IN = 256


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default suits short rows. With documents, the JVM and each worker would hold several off-heap copies
    of a batch of tens of megabytes, and retain that memory afterwards.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def broadcast_with_classes(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definitions. A plain broadcast requires them to be installed on executors."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_text_batches(
    df: DataFrame,
    text_col: str,
    batch_fn: Callable[[pa.Array], Mapping],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by applying ``batch_fn`` to the text column.

    ``batch_fn`` receives a slice of non-null texts and returns a mapping of column names to values.
    """
    configure_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch, slice_bytes):
                yield pa.RecordBatch.from_pydict(
                    batch_fn(texts), arrow_schema
                ).to_struct_array()

    # Wrap the UDF in a generator (inline) so that a filter on its output does not evaluate it a second time.
    return df.select(
        *map(quoted, columns_except(df, schema.names)),
        inline(array(compute_columns(text_col))),
    )


def tree_reduce_chunks(
    chunks: DataFrame, merge_fn: Callable[[Iterator[pa.Buffer]], bytes], num_tasks: int
) -> list[Row]:
    """Tree-reduce the ``values`` for each ``start`` offset with ``merge_fn``, given one chunk per task and offset.

    Each merge takes at most ``_FAN_IN`` chunks, so larger inputs need several levels. Only the last is collected.
    """

    def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        merged = merge_fn(
            values.as_buffer()
            for batch in chain([first_batch], batches)
            for values in batch["values"]
        )
        yield first_batch.select(["start", "branch"])[:1].append_column(
            "values", pa.array([merged])
        )

    chunks = chunks.withColumn("branch", spark_partition_id())
    for _ in range(max(math.ceil(math.log(num_tasks, _FAN_IN)), 1)):
        groups = chunks.withColumn("branch", floor(col("branch") / _FAN_IN)).groupBy(
            "start", "branch"
        )
        chunks = groups.applyInArrow(
            merge_group, "start long, branch long, values binary"
        )
    return chunks.select("start", "values").collect()


def sum_partition_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Coalesce to at most one partition per core, apply ``partition_fn`` to each, and sum the results.

    ``partition_fn`` must return a float64 array of the given ``shape``.
    """

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches).ravel()
        for start in range(0, len(values), _CHUNK_SIZE):
            if (chunk := values[start : start + _CHUNK_SIZE]).any():
                yield pa.record_batch({"start": [start], "values": [chunk.tobytes()]})

    configure_arrow_batch_size(df.sparkSession)
    num_tasks = df.sparkSession.sparkContext.defaultParallelism
    result = np.zeros(shape)
    partials = df.coalesce(num_tasks).mapInArrow(
        emit_chunks, "start long, values binary"
    )
    for start, values in tree_reduce_chunks(
        partials, lambda buffers: sum(map(np.frombuffer, buffers)).tobytes(), num_tasks
    ):
        result.ravel()[start : start + _CHUNK_SIZE] = np.frombuffer(values)
    return result


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column numeric edge list with a representative node of its ``component``."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_array = np.hstack([np.vstack(batch.columns) for batch in batches])
        nodes, endpoints = np.unique(edge_array.ravel(), return_inverse=True)
        roots = label_components(len(nodes), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    return connected_components(
        edges.toDF("source", "target"),
        lambda df: df.coalesce(1).mapInArrow(
            label_partition, "node long, component long"
        ),
    )
