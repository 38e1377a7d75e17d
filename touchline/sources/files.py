"""Small-file I/O and folder listings for any file system available to the cluster's Hadoop client."""

import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


def plain_path(uri: str) -> str:
    """Normalize a file URI reported by a DataFrame to the format of `Folder.path`."""
    return unquote(uri).replace(":///", ":/", 1)


def all_exist(spark: SparkSession, paths: Iterable[str]) -> bool:
    """Return whether every path exists as a file or folder."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_paths = map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), paths)
    return all(path.getFileSystem(hadoop_conf).exists(path) for path in hadoop_paths)


class Folder:
    """A folder on local disk, HDFS or an object store. Intended for metadata; use Spark for data I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        input_path = self._hadoop_path(path)
        self._fs = input_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(input_path)
        self.path: str = self._root.toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def files_other_than(self, excluded_paths: Collection[str]) -> Iterator[str]:
        """Recursively yield file paths, skipping `excluded_paths`. Makes one listing call per subfolder."""
        to_paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        # Converting a whole listing to a string in one JVM call is much faster than one call per entry.
        array_to_string = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        pending_paths = [self.path]
        while pending_paths:
            if (path := pending_paths.pop()) in excluded_paths:
                continue
            entry = self._hadoop_path(path)
            if self._fs.isDirectory(entry):
                listing = array_to_string(to_paths(self._fs.listStatus(entry)))[1:-1]
                pending_paths += [
                    f"{path}/{name}" for name in f",{listing}".split(f",{path}/")[1:]
                ]
            elif self._fs.exists(entry):
                yield path

    def has(self, name: str) -> bool:
        """Return whether the folder contains the named entry."""
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Encode the text as UTF-8 and write it with `create_file`."""
        return self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Return False if the name already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> bool:
        """Rename an entry without overwriting an existing one. Return whether the rename succeeded."""
        return not self.has(new_name) and self._fs.rename(
            self._entry(old_name), self._entry(new_name)
        )

    def make_child(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._fs.mkdirs(self._entry(name))

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its path."""
        child = self._new_child(prefix)
        self._fs.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path, and delete it when the block exits."""
        child = self._new_child(prefix)
        try:
            yield child.toString()
        finally:
            self._fs.delete(child, True)

    def _new_child(self, prefix: str):
        child = self._entry(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        return child

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)
