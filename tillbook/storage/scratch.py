"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks they survive the loss of
an executor, and later steps see their true size and read only the columns they need.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import ConfigurationError
from tillbook.session import is_local
from tillbook.storage.filesystem import Folder


class _ScratchScope(NamedTuple):
    folder: str
    cleanup: ExitStack


_current_scope: ContextVar[_ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder. Only local sessions fall back to a temporary folder."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_root()


@functools.cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tillbook-")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a scratch path that is unique across calls and applications."""
    scope = _current_scope.get()
    parent = scope.folder if scope else get_scratch_root(spark)
    return f"{parent}/tillbook-{purpose}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to scratch storage and read them back, truncating the lineage."""
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`stage`, but also return the row count observed during the write."""
    observation = Observation()
    return (
        stage(rows.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


def staged_files_exist(rows: DataFrame) -> bool:
    """Return whether a staged DataFrame's files still exist. All are deleted on scope exit."""
    files = rows.inputFiles()
    return bool(files) and Folder(rows.sparkSession, unquote(files[0])).exists()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the block on exit.

    DataFrames staged in the block cannot be read afterwards. Scratch data written outside any
    scope remains until the cluster's retention policy removes it.
    """
    root = Folder(spark, get_scratch_root(spark))
    with root.temporary_subfolder("tillbook-scope") as name, ExitStack() as cleanup:
        cleanup.callback(
            _current_scope.reset,
            _current_scope.set(_ScratchScope(f"{root.uri}/{name}", cleanup)),
        )
        yield


def register_scope_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run just before the current scope, if any, deletes its data."""
    if scope := _current_scope.get():
        scope.cleanup.callback(callback)
