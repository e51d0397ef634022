"""File system helpers that use Hadoop on the driver and Arrow on executors."""

from collections.abc import Iterator
from dataclasses import dataclass
from posixpath import join

from pyarrow import fs
from pyspark.sql import SparkSession

from skiprank.functions.labels import CSV_EXTENSION

# Spark and Hadoop ignore files and directories with these prefixes.
HIDDEN_PREFIXES = ("_", ".")
# Maps Hadoop URI schemes to Arrow schemes for the object stores Arrow supports natively.
_OBJECT_STORES = {"s3": "s3", "s3a": "s3", "gs": "gs", "abfs": "abfs", "abfss": "abfss"}


@dataclass(frozen=True)
class SerializablePath:
    """A fully qualified path that can be sent to executors, where no SparkSession is available."""

    scheme: str
    authority: str
    path: str

    def connect(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the path within it. Unknown schemes use libhdfs."""
        if self.scheme == "file":
            return fs.LocalFileSystem(), self.path
        if scheme := _OBJECT_STORES.get(self.scheme):
            filesystem, bucket = fs.FileSystem.from_uri(f"{scheme}://{self.authority}")
            return filesystem, join(bucket, self.path.lstrip("/"))
        return (
            fs.HadoopFileSystem(f"{self.scheme}://{self.authority}", port=0),
            self.path,
        )


class StoragePath:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.filesystem = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self.filesystem.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.filesystem.getFileStatus(self.hadoop_path).isFile()

    def address(self) -> SerializablePath:
        uri = self.filesystem.makeQualified(self.hadoop_path).toUri()
        return SerializablePath(
            uri.getScheme(), uri.getAuthority() or "", uri.getPath()
        )

    def children(self) -> list[str]:
        """The names in a folder; none if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self.filesystem.listStatus(self.hadoop_path)
        ]

    def data_files(self) -> Iterator[str]:
        """Lazily yield file names recursively, skipping hidden entries unless they end in .csv."""
        pending = [self.hadoop_path]
        while pending:
            entries = self.filesystem.listStatusIterator(pending.pop())
            while entries.hasNext():
                entry = entries.next()
                name = entry.getPath().getName()
                if name.startswith(HIDDEN_PREFIXES) and not name.endswith(
                    CSV_EXTENSION
                ):
                    continue
                if entry.isDirectory():
                    pending.append(entry.getPath())
                else:
                    yield name

    def signature(self) -> str:
        """Return a fingerprint that changes when files here are added, removed or rewritten."""
        summary = self.filesystem.getContentSummary(self.hadoop_path)
        modified_at = self.filesystem.getFileStatus(
            self.hadoop_path
        ).getModificationTime()
        return f"{self.hadoop_path} {summary.getFileCount()} {summary.getLength()} {modified_at}"

    def create(self) -> None:
        """Create an empty file, failing if it exists."""
        self.filesystem.create(self.hadoop_path, False).close()

    def make_folder(self) -> None:
        self.filesystem.mkdirs(self.hadoop_path)
