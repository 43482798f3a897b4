"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

_STAGING_SUFFIX = ".draft"


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of a file or subfolder."""
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._files.exists(self._entry(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subfolder's sorted entry names, excluding staging files; empty if missing."""
        statuses = self._files.listStatus(self._entry(name)) if self.has(name) else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.endswith(_STAGING_SUFFIX))

    def size_of(self, name: str) -> int:
        """Return the total size of a file or subfolder in bytes."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        staging_path = self._entry(f"{name}.{uuid4().hex}{_STAGING_SUFFIX}")
        with closing(self._files.create(staging_path, False)) as stream:
            stream.write(text.encode())
        if self.has(name) or not self._files.rename(staging_path, self._entry(name)):
            raise FileExistsError(f"another writer has created {self.child(name)}")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The destination must not exist."""
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"cannot rename {self.child(name)} to {new_name}")

    def temporary(self, prefix: str) -> "TemporaryFolder":
        """Create a subfolder with a unique name."""
        return TemporaryFolder(self._files, self._entry(f"{prefix}-{uuid4().hex}"))


class TemporaryFolder:
    """A folder created by this application. The library never deletes any other folder."""

    def __init__(self, fs, hadoop_path):
        fs.mkdirs(hadoop_path)
        self._files, self._location = fs, hadoop_path
        self.path = hadoop_path.toString()
        self.name = hadoop_path.getName()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._location)
