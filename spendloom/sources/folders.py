"""File and directory operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a file system accessible to Spark. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """List file and subdirectory names in sorted order, non-recursively."""
        dir_path = self._hadoop_path(self.path)
        if not self._file_system.exists(dir_path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(dir_path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, or None. Only that name is fetched from the JVM."""
        sorted_matches = self._file_system.globStatus(
            self._hadoop_path(self.path, pattern)
        )
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory and its subdirectories."""
        return self._file_system.getContentSummary(
            self._hadoop_path(self.path)
        ).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory to another relative path, which must not already exist."""
        source, target = (
            self._hadoop_path(self.path, relative_path)
            for relative_path in (name, new_name)
        )
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            source, target
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def delete(self, name: str = ".") -> None:
        """Recursively delete the directory or an entry in it. Use only on paths the caller created."""
        path = self._hadoop_path(self.path, name)
        self._file_system.delete(path, True)
        self._file_system.cancelDeleteOnExit(path)

    def delete_on_exit(self) -> None:
        """Delete the directory when Spark's JVM exits. Use only on directories the caller created."""
        self._file_system.deleteOnExit(self._hadoop_path(self.path))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> str:
        """Atomically create a small text file and return its path. The file must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(
            self._hadoop_path(self.path, temp_name), False
        )
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
        return f"{self.path}/{name}"
