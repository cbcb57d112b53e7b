"""Basic file operations for any file system that Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, supporting local paths, HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._child(f".{name}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"Could not publish {name} in {self.path}")

    def create_for_this_run(self) -> None:
        """Create the folder, which must not already exist, and mark it for deletion when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    @contextmanager
    def created_for_a_while(self) -> Iterator[None]:
        """Create the folder, which must not already exist, and delete it when the context exits."""
        self.create_for_this_run()
        try:
            yield
        finally:
            self.remove()
            self._files.cancelDeleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the file or folder. Use only on uniquely named paths that the caller created."""
        self._files.delete(self._path, True)

    def _child(self, name: str):
        return self._path_type(self._path, name)
