"""CSV exports published at a stable path for downstream consumers."""

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from spendloom.sources.folders import Folder

_DRAFTS = "_drafts"
_SUPERSEDED = "_superseded"
_DESCRIPTION = "_export.json"

_DIALECT = {"header": "true", "escape": '"', "dateFormat": "yyyy-MM-dd"}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Use a null marker that never occurs, so an empty field is read as null and "" as an empty string.
_READ_OPTIONS = {**_DIALECT, "multiLine": "true", "lineSep": "\n", "nullValue": "\0"}


class CsvExport:
    """The directory ``<export_dir>/<name>``, containing only the latest export's CSV files, each with a header.

    Spark's overwrite mode would delete the previous export before the new write succeeds. Instead, new files
    are written to a staging directory and then swapped in, and previous exports are kept in ``_superseded``.
    """

    def __init__(self, spark: SparkSession, export_dir: str, name: str):
        self._exports = Folder(spark, export_dir)
        self._name = name
        self.spark = spark
        self.path = f"{self._exports.path}/{name}"

    def run_id(self) -> str | None:
        """Return the export's run ID, or None if there is no export or no ID was recorded."""
        return self._description().get("run_id")

    def read(self) -> DataFrame:
        """Read the export with its original schema and values."""
        if not (metadata := self._description()):
            raise FileNotFoundError(f"Nothing has been exported to {self.path}.")
        return self.spark.read.load(
            self.path, "csv", StructType.fromJson(metadata["schema"]), **_READ_OPTIONS
        )

    def replace(self, df: DataFrame, *, run_id: str | None = None) -> int:
        """Replace the export with ``df`` and return the row count. File name order preserves any sort order."""
        staging_dir = f"{_DRAFTS}/{uuid.uuid4().hex}"
        observation = Observation()
        folder = Folder(self.spark, f"{self._exports.path}/{staging_dir}")
        df.observe(observation, count("*").alias("rows")).write.options(
            **_WRITE_OPTIONS
        ).csv(folder.path)
        folder.create_text(
            _DESCRIPTION,
            json.dumps({"schema": df.schema.jsonValue(), "run_id": run_id}),
        )
        self._commit(staging_dir)
        return observation.get["rows"]

    def _commit(self, staging_dir: str) -> None:
        if self._name in self._exports.names():
            self._exports.move(
                self._name, f"{_SUPERSEDED}/{self._name}-{uuid.uuid4().hex}"
            )
        self._exports.move(staging_dir, self._name)

    def _description(self) -> dict:
        folder = Folder(self.spark, self.path)
        return (
            json.loads(folder.read_text(_DESCRIPTION))
            if folder.last_name(_DESCRIPTION)
            else {}
        )
