"""Basic file operations on the same Hadoop file systems that Spark uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_folders: set[str] = set()

    @property
    def is_mounted(self) -> bool:
        """Whether this storage is also accessible through local file I/O."""
        return self._hadoop.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """List the entry names directly under ``folder``, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        ]

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes = b"") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_folder(self, folder: str, temporary: bool = False) -> None:
        """Create a new folder. If ``temporary``, it is deleted when the application exits."""
        path = self._path(folder)
        if self._hadoop.exists(path):
            raise FileExistsError(folder)
        self._hadoop.mkdirs(path)
        self._own_folders.add(folder)
        if temporary:
            self._hadoop.deleteOnExit(path)

    def rename_own_file(self, folder: str, name: str, new_name: str) -> None:
        """Rename a file within ``folder``, which must have been created by this instance."""
        if not self.made(folder):
            raise PermissionError(f"{folder} was not made by this run")
        if not self._hadoop.rename(
            self._path(f"{folder}/{name}"), self._path(f"{folder}/{new_name}")
        ):
            raise OSError(f"Could not rename {name} in {folder}")

    def made(self, folder: str) -> bool:
        return folder in self._own_folders

    def remove_own_folder(self, folder: str, subpath: str | None = None) -> None:
        """Delete ``folder``, or only ``subpath`` within it. This instance must have created the folder."""
        if not self.made(folder):
            raise PermissionError(f"{folder} was not made by this run")
        self._hadoop.delete(
            self._path(f"{folder}/{subpath}" if subpath else folder), True
        )
        if not subpath:
            self._own_folders.remove(folder)
