"""A thin wrapper around the Hadoop FileSystem operations needed for publishing."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileStore:
    """File operations on paths relative to a root, on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._system = self._new_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.root: str = self._system.makeQualified(self._new_path(root)).toString()

    def _path(self, path: str):
        return self._new_path(f"{self.root}/{path}")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern))
        if not statuses:
            return []
        # Join the paths in the JVM, since each Py4J call costs more than listing a file.
        wrap_array = self._gateway.jvm.scala.Predef.genericWrapArray
        paths = wrap_array(self._hadoop.FileUtil.stat2Paths(statuses))
        return sorted(
            path[len(self.root) + 1 :] for path in paths.mkString("\n").split("\n")
        )

    def read(self, path: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, path: str, text: str) -> None:
        """Create a small text file."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> bool:
        """Rename a file or directory and return True on success. Never overwrites a directory."""
        target = self._path(dst)
        self._system.mkdirs(target.getParent())
        return self._system.rename(self._path(src), target)

    def replace(self, src: str, dst: str) -> None:
        """Atomically rename ``src`` to ``dst``, overwriting any existing file."""
        if not self.rename(src, dst):
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._system.getUri(), self._system.getConf()
            )
            context.rename(self._path(src), self._path(dst), options)
