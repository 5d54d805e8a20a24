"""Folder operations built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._hadoop.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, path: str) -> None:
        if not self._hadoop.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        self._hadoop.mkdirs(self._path(target).getParent())
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def temporary_folder(self, path: str) -> "TemporaryFolder":
        """Create a folder that is deleted by ``remove()`` or when the Spark application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        return TemporaryFolder(path, self._hadoop, self._path(path))


class TemporaryFolder:
    """A temporary folder created by this run. The library never deletes anything else."""

    def __init__(self, path: str, hadoop_fs, hadoop_path):
        self.path = path
        self._hadoop = hadoop_fs
        self._hadoop_path = hadoop_path
        hadoop_fs.deleteOnExit(hadoop_path)

    def remove(self) -> None:
        self._hadoop.cancelDeleteOnExit(self._hadoop_path)
        self._hadoop.delete(self._hadoop_path, True)
