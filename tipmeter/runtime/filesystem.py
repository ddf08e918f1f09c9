"""Directory listings and small text file I/O through the Hadoop FileSystem API."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or folder in a listing, with its modification time as a naive UTC datetime."""

    name: str
    modified_at: datetime


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # Look up the fully qualified name in one call. With chained attribute access, Py4J would
    # search all JARs for each package segment as if it were a class.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isFile()


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """The direct children of a folder; none if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return [
        FileEntry(
            status.getPath().getName(),
            datetime.fromtimestamp(status.getModificationTime() / 1000, UTC).replace(
                tzinfo=None
            ),
        )
        for status in filesystem.listStatus(hadoop_path)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a manifest."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class ManagedFolder:
    """A folder created by this run. It is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path
        self._filesystem, self._location = _resolve_hadoop_path(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)

    def publish_as(self, path: str) -> None:
        """Rename the finished folder to `path`, which must be unused and on the same file system."""
        _, target_path = _resolve_hadoop_path(self._spark, path)
        if self._filesystem.exists(target_path) or not self._filesystem.rename(
            self._location, target_path
        ):
            raise OSError(f"{self.path} cannot become {path}")

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._filesystem.deleteOnExit(self._location)
