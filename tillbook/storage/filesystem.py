"""File system operations that Spark's readers and writers do not provide."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import chain
from typing import Self

from pyspark.sql import SparkSession

from tillbook.errors import MissingInputError

# Matches the paths that Spark's readers ignore.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^=/]*(/|$))|\._COPYING_(/|$)")


class Folder:
    """A folder on any file system that Spark supports: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        path = self._path(str(location))
        self._fs = path.getFileSystem(self._conf)
        self._root = self._fs.makeQualified(path)
        self.uri: str = self._root.toString()

    @property
    def depth(self) -> int:
        """The number of components in the folder's absolute path."""
        return self._root.depth()

    def locate(self, name: str = "") -> str:
        """Return the URI of the folder or the entry ``name``, with glob characters escaped."""
        return _escape_glob(f"{self.uri}/{name}")

    def create(self, name: str = ".") -> None:
        """Create the subfolder ``name`` if it does not exist. Defaults to the folder itself."""
        self._fs.mkdirs(self._child(name))

    def exists(self, name: str = ".") -> bool:
        """Return whether the entry ``name`` exists. Defaults to the folder itself."""
        return self._fs.exists(self._child(name))

    def require(self) -> Self:
        """Return this folder, or raise ``MissingInputError`` if it does not exist."""
        if not self.exists():
            raise MissingInputError(f"The folder {self.uri} does not exist")
        return self

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write or overwrite a small UTF-8 file, staging it so no partial write is visible."""
        with self.temporary_subfolder("_staging") as staging_dir:
            with closing(self._fs.create(self._child(f"{staging_dir}/text"))) as stream:
                stream.write(text.encode())
            self.move(f"{staging_dir}/text", name)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the entries that match ``pattern``."""
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return sorted(path[len(self.uri) + 1 :] for path in paths)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry matches ``pattern``, without fetching matches from the JVM."""
        return len(self._matches(pattern)) > 0

    def slices(self, batch_size: int) -> list[list[str]]:
        """Return batches of up to ``batch_size`` paths covering all files here that Spark reads.

        Listing stops at the first depth where the total entry count exceeds ``batch_size``.
        """
        levels = []
        while sum(map(len, levels)) <= batch_size:
            levels.append(self._matches("*/" * len(levels) + "*"))
            if not len(levels[-1]):
                return [[self.locate()]]
        files = [
            status.getPath().toString()
            for status in chain(*levels[:-1])
            if status.isFile()
        ]
        # The last level can be large, so fetch all its paths in a single Py4J call.
        to_scala_seq = (
            self._gateway.jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
        )
        paths = (
            to_scala_seq(self._hadoop.FileUtil.stat2Paths(levels[-1]))
            .mkString("\0")
            .split("\0")
        )
        relative_paths = (path[len(self.uri) :].lstrip("/") for path in files + paths)
        visible_paths = [
            self.locate(path)
            for path in relative_paths
            if not _HIDDEN_PATH_PATTERN.search(path)
        ]
        return [
            visible_paths[i : i + batch_size]
            for i in range(0, len(visible_paths), batch_size)
        ] or [[self.locate()]]

    def move(self, source: str, target: str) -> None:
        """Move a file, overwriting ``target``. Atomic if the file system has atomic renames."""
        source_path = self._child(source)
        target_path = self._child(target)
        if self.uri.startswith("file:"):
            # Hadoop's local renames are not atomic and involve checksum sidecar files.
            os.makedirs(target_path.getParent().toUri().getPath(), exist_ok=True)
            os.replace(source_path.toUri().getPath(), target_path.toUri().getPath())
        elif self._fs.exists(target_path):
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._conf
            )
            context.rename(source_path, target_path, options)
        elif not (
            self._fs.mkdirs(target_path.getParent())
            and self._fs.rename(source_path, target_path)
        ):
            raise OSError(f"Could not move {source} to {target} in {self.uri}")

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its name, and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        try:
            yield name
        finally:
            self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path(self._root, name)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(self.locate() + pattern)) or []


def _escape_glob(location: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)
