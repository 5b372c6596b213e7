"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme that Spark resolves."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def is_file(self) -> bool:
        fs, path = self._open()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names of this directory, or an empty list if it is missing."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self) -> str:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        fs, path = self._open()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: HadoopPath) -> None:
        """Rename this file atomically, without overwriting an existing ``target``."""
        fs, path = self._open()
        _, target_path = target._open()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise FileExistsError(target.path)

    def _open(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return path.getFileSystem(hadoop_conf), path


class ManagedDirectory(HadoopPath):
    """A directory with a unique generated name, and so the only path type that allows deletion."""

    def __init__(self, parent: HadoopPath, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(parent.spark, (parent / self.name).path)

    def remove(self) -> None:
        """Delete the directory recursively. This is a no-op if nothing was written to it."""
        fs, path = self._open()
        fs.delete(path, True)
