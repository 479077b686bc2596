"""Basic file operations on any Hadoop-compatible file system. Existing files are never overwritten."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark supports: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI for use in tasks, which would treat a path without a scheme as executor-local."""
        return self._hadoop_path(self.qualified().path).toUri().toASCIIString()

    def qualified(self) -> "Folder":
        """Return this directory with a fully qualified path, including the file system scheme."""
        return Folder(
            self._spark,
            self._file_system.makeQualified(self._hadoop_path(self.path)).toString(),
        )

    def path_of(self, name: str) -> str:
        """Return the full path of a file or subdirectory."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._file_system.exists(self._entry(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._file_system.getContentSummary(self._entry(name)).getLength()

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._entry(name))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file."""
        stream = self._file_system.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file under a temporary name, then rename it so readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def make_folder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._file_system.mkdirs(self._entry(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, raising OSError if the destination exists or the rename fails."""
        if self.exists(new_name) or not self._file_system.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(
                f"cannot rename {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def remove(self, name: str) -> None:
        """Recursively delete an entry if it exists. Use only for entries that the caller named and created."""
        self._file_system.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))
