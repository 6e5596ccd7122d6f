"""Small-file I/O and directory listings on any file system configured for the Spark session."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at ``root``. It never overwrites, and deletes only paths it allocated."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._path(root)
        self._system = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root: str = self._system.makeQualified(root_path).toString().rstrip("/")
        self._own_paths: set[str] = set()

    def new_path(self, prefix: str) -> str:
        """Allocate a unique path by appending a random suffix to ``prefix``."""
        path = f"{prefix}-{uuid.uuid4().hex[:8]}"
        self._own_paths.add(path)
        return path

    def delete_if_own(self, directory: str) -> bool:
        """Delete a directory only if it is within a :meth:`new_path` of this instance; return True if deleted."""
        is_owned = any(
            f"{directory}/".startswith(f"{path}/") for path in self._own_paths
        ) and ".." not in directory.split("/")
        return is_owned and self._system.delete(self._path(directory), True)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def partition_paths(self, directory: str, depth: int) -> list[str]:
        """List the relative partition paths, such as ``a=1/b=2``, that are ``depth`` levels below a directory."""
        children = (
            [name for name in self.names(directory) if "=" in name] if depth else []
        )
        if depth <= 1:
            return children
        return [
            f"{name}/{subpath}"
            for name in children
            for subpath in self.partition_paths(f"{directory}/{name}", depth - 1)
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.draft-{uuid.uuid4().hex[:8]}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")
