"""Path operations for any file system that Spark supports."""

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder path, resolved as Spark does using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The path as a fully qualified, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def shares_file_system(self, other: "StoragePath") -> bool:
        return self._fs.getUri().equals(other._fs.getUri())

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"The folder {self} could not be created")

    def make_temporary_folder(self, name: str) -> "StoragePath":
        """Create a new subfolder that is deleted when the application exits."""
        folder = self / name
        if folder.exists():
            raise FileExistsError(str(folder))
        folder.make_folder()
        self._fs.deleteOnExit(folder._path)
        return folder

    def rename(self, target: "StoragePath") -> None:
        """Move this path to ``target`` on the same file system. Fails if ``target`` exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"{self} could not be moved to {target}")

    def names(self) -> list[str]:
        """Return the sorted entry names of a small folder, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def create(self, text: str = "") -> None:
        """Write a small new file. Fails if the file exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
