"""File operations for table storage, on any Hadoop file system that Spark is configured for."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def list_scan_paths(scan: DataFrame) -> DataFrame:
    """Return a DataFrame with the ``path`` of each of a scan's input files, without collecting the list to Python."""
    spark = scan.sparkSession
    paths = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")


class FileSystemClient:
    """Client for small-file operations on the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, for readers other than Spark."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the names of a directory's entries, or an empty list if it does not exist."""
        return [entry.getPath().getName() for entry in self._entries(directory)]

    def modified_at(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str, temp_dir: str) -> None:
        """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
        temp_path = f"{temp_dir}/.draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. Raise ``FileExistsError`` if the target exists or the rename fails."""
        self.make_folder(target.rsplit("/", 1)[0])
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(
                f"{target} already exists; is another job writing there?"
            )

    def _entries(self, directory: str) -> Sequence:
        return (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        )
