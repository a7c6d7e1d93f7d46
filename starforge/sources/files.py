"""Non-destructive file and folder operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or a local disk; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, matching how Spark reports file paths."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the qualified path as a percent-encoded URI, as other libraries expect."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Folder") -> None:
        """Rename this file or folder, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(f"ERROR: {target.path} already exists")
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"ERROR: could not move {self.path} to {target.path}")

    def first_bytes(self, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` bytes, decompressing if the extension matches a codec."""
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._system.getConf()).getCodec(self._path)
        stream = self._system.open(self._path)
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    num_bytes
                )
            )
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file in this folder."""
        stream = self._system.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Like ``add_bytes``, for UTF-8 text."""
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically, failing if it already exists."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)
