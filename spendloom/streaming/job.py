"""Base class and keyed sink shared by the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendloom import settings
from spendloom.sources.folders import Folder
from spendloom.sources.stored import empty_frame

BATCH_ID = "batch_id"

_STATE_STORES_FILE = "state_stores.txt"

_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects aggregation after a stateful function because a watermark could drop its rows. We use no watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``output_dir`` and resumes from them."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = str(output_dir).rstrip("/")
        self._checkpoint_dir = f"{self.output_dir}/checkpoint"

    def state_stores(self) -> int:
        """Return the shuffle partition count from the job's first start, which is persisted with the checkpoint."""
        checkpoint = Folder(self.spark, self._checkpoint_dir)
        if not checkpoint.last_name(_STATE_STORES_FILE):
            checkpoint.create_text(
                _STATE_STORES_FILE, self.spark.conf.get("spark.sql.shuffle.partitions")
            )
        return int(checkpoint.read_text(_STATE_STORES_FILE))

    def changes(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateful transformations and return a stream of the rows each batch inserts or updates."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes. Must be idempotent, as Spark replays an interrupted batch on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current rows of the job's main table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"5 minutes"``). If omitted, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        # A streaming query keeps the session settings it started with.
        with settings.defaults(self.spark, _STREAM_SETTINGS):
            return (
                writer.option("checkpointLocation", self._checkpoint_dir)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the :meth:`result`."""
        self.start(stream).awaitTermination()
        return self.result()


class KeyedSink:
    """A merge-on-read Parquet table, partitioned by ``batch_id``, holding the rows each batch inserted or updated.

    Reads take each key's row from its latest batch, so even replaying a partially written batch produces no
    duplicates.
    """

    def __init__(
        self, job: StreamJob, name: str, keys: Sequence[str], columns: StructType | str
    ):
        self._folder = Folder(job.spark, f"{job.output_dir}/{name}")
        self._keys = keys
        self._schema = (
            StructType.fromDDL(columns) if isinstance(columns, str) else columns
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key. An already written batch runs against the noop sink, only to update the state store."""
        batch_folder = Folder(
            self._folder.spark, f"{self._folder.path}/{BATCH_ID}={batch_id}"
        )
        writer = df.select(*self._schema.names).write.mode("append")
        writer.format("noop" if batch_folder.last_name("_SUCCESS") else "parquet").save(
            batch_folder.path
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key. Filters on key columns are pushed down to the file scan."""
        spark = self._folder.spark
        column_names = self._schema.names
        if not self._folder.last_name(f"{BATCH_ID}=*"):
            return empty_frame(spark, self._schema)
        df = spark.read.schema(
            StructType([*self._schema]).add(BATCH_ID, "long")
        ).parquet(self._folder.path)
        values = struct(*(name for name in column_names if name not in self._keys))
        latest_df = df.groupBy(*self._keys).agg(
            max_by(values, BATCH_ID).alias("latest")
        )
        return latest_df.select(*self._keys, "latest.*").select(*column_names)
