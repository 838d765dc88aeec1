"""File system operations missing from the DataFrame API, for any storage that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


def read_head(spark: SparkSession, uri: str, max_bytes: int) -> bytes:
    """Read up to ``max_bytes`` from the start of a file, decompressing it if needed."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    codec = hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(path)
    stream = path.getFileSystem(hadoop_conf).open(path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


class Folder:
    """A directory on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._storage = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI."""
        return self._storage.makeQualified(self._location).toString()

    def child(self, name: str) -> "Folder":
        """Return a subdirectory, which need not exist."""
        return Folder(self._spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self._storage.exists(self._location):
            return []
        return [
            entry.getPath().getName()
            for entry in self._storage.listStatus(self._location)
        ]

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._storage.exists(self._hadoop_path(self._location, name))

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._storage.exists(self._location)

    def sibling(self, name: str) -> "Folder":
        """Return a sibling directory, which need not exist."""
        return Folder(self._spark, f"{self.uri.rpartition('/')[0]}/{name}")

    def move_to(self, target: "Folder") -> None:
        """Rename this directory to ``target``, which must not exist, creating parents as needed."""
        self._storage.mkdirs(target._location.getParent())
        if target.exists() or not self._storage.rename(
            self._location, target._location
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def move_into(self, parent: "Folder") -> None:
        """Move this directory into ``parent``."""
        self.move_to(parent.child(self.name))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._storage.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Atomically write a small file, which must not already exist."""
        target_path = self._hadoop_path(self._location, name)
        temp_path = self._hadoop_path(self._location, f"_{uuid4().hex}.draft")
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._storage.exists(target_path) or not self._storage.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A temporary directory created by this process. No other ``Folder`` type can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        if self.exists():
            raise FileExistsError(self.path)
        self._storage.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._storage.delete(self._location, True)

    def remove_entry(self, name: str) -> None:
        """Delete the named entry if it exists."""
        if name in self.names():
            self._storage.delete(self._hadoop_path(self._location, name), True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when Spark exits."""
        self._storage.deleteOnExit(self._location)
