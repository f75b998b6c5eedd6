"""File operations that the DataFrame API lacks, using the session's Hadoop file system configuration."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the folder's normalized, fully qualified URI."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._files.exists(self._new_path(self._root, name))

    def names(self, subfolder: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        path = self._new_path(self._root, subfolder)
        if not self._files.exists(path):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(path)]

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. Raise ``OSError`` if the target already exists or the rename fails."""
        target = self._new_path(self._root, new_name)
        if self._files.exists(target) or not self._files.rename(
            self._new_path(self._root, name), target
        ):
            raise OSError(f"cannot rename {name} to {new_name}")

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return ``False`` if it already exists."""
        target = self._new_path(self._root, name)
        temp_path = self._new_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.exists(target) and self._files.rename(temp_path, target):
            return True
        self._files.delete(temp_path, False)
        return False
