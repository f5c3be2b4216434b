"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files before it writes the new ones, so a job that fails midway
leaves nothing to read. Here Spark always writes to a new folder, and a small numbered manifest then lists
the folders that make up the table::

    <table>/data/<id>/...          immutable data files written by Spark
    <table>/versions/<n>.json      manifests; the highest number is the current version

Writes never delete files, so a reader keeps a consistent snapshot of the version it opened.
"""

import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from spendloom import settings
from spendloom.functions.dates import year_month
from spendloom.sources.folders import Folder

_PARTITION_COLUMN = "stored_part"

# Let each task keep one file open per output partition. Otherwise it sorts all its rows by partition and spills.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "48"}

# Names repeat daily. By default, Parquet falls back to plain encoding at about 30,000 distinct names per file.
_FILE_OPTIONS = {"parquet.dictionary.page.size": 16 * 2**20}


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    run_id: str | None = None

    def file_name(self) -> str:
        return f"{self.number:010d}.json"

    def writes(self) -> set[str]:
        """Return the data folders this version references, relative to the table root."""
        return {"/".join(folder.split("/")[:2]) for folder in self.parts.values()}


class StoredTable:
    """A single-writer table whose named partitions, such as months or batches, can be overwritten individually."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = Folder(spark, f"{self.path}/versions")
        self._own_writes: set[str] = set()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current().number > 0

    def run_id(self) -> str | None:
        """Return the run ID of the current version, if one was recorded."""
        return self._current().run_id

    def has_version_of(self, run_id: str) -> bool:
        """Return whether the given run committed the current version or an earlier one."""
        manifest_names = (
            name for name in reversed(self._versions.names()) if name.endswith(".json")
        )
        return any(self._version(name).run_id == run_id for name in manifest_names)

    def folders(self) -> dict[str, str]:
        """Map each current partition to its folder, for tools that read the files directly."""
        return {
            name: f"{self.path}/{folder}"
            for name, folder in self._current().parts.items()
        }

    def superseded_folders(self) -> list[str]:
        """List data and partition folders the current version does not reference, for a retention policy to expire."""
        version = self._current()
        data_dirs = {
            f"data/{name}" for name in Folder(self.spark, f"{self.path}/data").names()
        }
        partition_dirs = {
            folder
            for data_dir in data_dirs & version.writes()
            for folder in self._parts_in(data_dir).values()
        }
        unreferenced = (data_dirs - version.writes()) | (
            partition_dirs - set(version.parts.values())
        )
        return [f"{self.path}/{folder}" for folder in sorted(unreferenced)]

    def free_superseded(self) -> list[str]:
        """Immediately delete the superseded folders this instance wrote, and return those left by other writers."""
        own_prefixes = tuple(f"{self.path}/{name}" for name in self._own_writes)
        for folder in self.superseded_folders():
            if folder.startswith(own_prefixes):
                Folder(self.spark, folder).delete()
        return self.superseded_folders()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}.")
        paths = [
            f"{self.path}/{folder}"
            for name, folder in version.parts.items()
            if partitions is None or name in partitions
        ]
        schema = StructType.fromJson(version.schema)
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists."""
        if not self.exists():
            self._commit(_TableVersion(number=1, schema=schema.jsonValue()))

    def replace(
        self, df: DataFrame, *, part: Column | None = None, run_id: str | None = None
    ) -> int:
        """Overwrite the whole table and return the row count. ``part`` is the partition expression."""
        base = self._current()
        written, row_count = self._write(df, part) if df.columns else ({}, 0)
        self._commit(
            _TableVersion(base.number + 1, df.schema.jsonValue(), written, run_id)
        )
        return row_count

    def replace_parts(
        self,
        partitions: Collection[str],
        df: DataFrame,
        part: Column,
        run_id: str | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``. All other partitions keep their files."""
        base = self._current()
        written, _ = self._write(df, part)
        if unexpected := written.keys() - set(partitions):
            raise ValueError(
                f"Rows belong to parts that are not being replaced: {sorted(unexpected)}."
            )
        retained = {
            name: folder
            for name, folder in base.parts.items()
            if name not in partitions
        }
        self._commit(
            _TableVersion(
                base.number + 1, df.schema.jsonValue(), retained | written, run_id
            )
        )

    def drop_parts(
        self, partitions: Collection[str], run_id: str | None = None
    ) -> None:
        """Commit a version without the given partitions. This is a metadata-only operation."""
        base = self._current()
        retained = {
            name: folder
            for name, folder in base.parts.items()
            if name not in partitions
        }
        self._commit(_TableVersion(base.number + 1, base.schema, retained, run_id))

    def put_part(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as one partition. Reusing a name overwrites that partition, so retries are idempotent."""
        self.replace_parts([name], df, lit(name))

    def _write(self, df: DataFrame, part: Column | None) -> tuple[dict[str, str], int]:
        folder = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        writer = (
            observed_df.write
            if part is None
            else observed_df.withColumn(_PARTITION_COLUMN, part).write.partitionBy(
                _PARTITION_COLUMN
            )
        )
        with settings.defaults(
            df.sparkSession, {} if part is None else _CONCURRENT_WRITER_SETTINGS
        ):
            writer.options(**_FILE_OPTIONS).parquet(f"{self.path}/{folder}")
        self._own_writes.add(folder)
        if part is None:
            return {"all": folder}, observation.get["rows"]
        return self._parts_in(folder), observation.get["rows"]

    def _parts_in(self, folder: str) -> dict[str, str]:
        children = (
            name
            for name in Folder(self.spark, f"{self.path}/{folder}").names()
            if name.startswith(_PARTITION_COLUMN)
        )
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in children
        }

    def _current(self) -> _TableVersion:
        name = self._versions.last_name("*.json")
        return self._version(name) if name else _TableVersion()

    def _version(self, file_name: str) -> _TableVersion:
        return _TableVersion(**json.loads(self._versions.read_text(file_name)))

    def _commit(self, version: _TableVersion) -> None:
        self._versions.create_text(version.file_name(), json.dumps(asdict(version)))


def month_partition(date_col: str = "date") -> Column:
    """Return a calendar-month partition expression. Null dates map to ``undated``."""
    return coalesce(year_month(col(date_col).cast("date")), lit("undated"))


def collect_partition_names(df: DataFrame, part: Column) -> list[str]:
    """Collect the distinct partition names. Partitions are calendar periods or batches, so the list is short."""
    return [name for (name,) in df.select(part).distinct().collect()]


def read_parquet_or_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the stored table at ``path``, falling back to plain Parquet files."""
    table = StoredTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(str(path))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
