"""Read delivered files into a (path, content) DataFrame and classify them by file name."""

from collections.abc import Callable
from enum import StrEnum
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import MissingInputError
from tillbook.session import session_setting
from tillbook.storage.filesystem import Folder
from tillbook.storage.scratch import new_scratch_path

# By default a stream skips a new file whose timestamp is a week older than the newest one.
FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# A folder with more entries (files and subfolders) than this is read in batches of this size.
ENTRIES_PER_SLICE = 4000

_PARALLEL_LISTING_THRESHOLD_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class FileKind(StrEnum):
    """The kinds of input file, identified by case-sensitive file name pattern."""

    ORDERS = "orders_*.json"
    CUSTOMERS = "customers.csv"
    REFUNDS = "refunds.csv"

    def matches(self, path_col: str = "path") -> Column:
        """Return whether the path in ``path_col`` is a file of this kind."""
        prefix, wildcard, suffix = self.value.partition("*")
        name = file_name(path_col)
        return (
            name.startswith(prefix) & name.endswith(suffix)
            if wildcard
            else name == self.value
        )


def is_csv_file() -> Column:
    """Return whether the file at ``path`` is a customer or refund file."""
    return FileKind.CUSTOMERS.matches() | FileKind.REFUNDS.matches()


def file_name(path_col: str = "path") -> Column:
    """Return the part of ``path_col`` after the last '/'."""
    return F.substring_index(path_col, "/", -1)


def folder_name() -> Column:
    """Return the part of ``path`` before the last '/', or an empty string if there is none."""
    return F.regexp_extract("path", r"(?s)^(.*)/", 1)


def relative_path(folder: Folder, uri: Column | str = "_metadata.file_path") -> Column:
    """Return the path of ``uri`` relative to ``folder``. Defaults to the file being scanned."""
    encoded = F.regexp_extract(
        uri, rf"^[^:/]+:(?://[^/]*)?+(?:/[^/]+){{{folder.depth}}}/(.*)", 1
    )
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def read_in_batches(
    spark: SparkSession, folder: Folder, read_batch: Callable[[list[str]], DataFrame]
) -> DataFrame:
    """Read all locations in ``folder`` with ``read_batch`` and combine the results.

    A scan keeps the status of every file in driver memory. A very large folder is therefore
    read eagerly in batches, and the rows are staged in scratch storage.
    """
    batches = folder.slices(ENTRIES_PER_SLICE)
    if len(batches) == 1:
        return read_batch(batches[0])
    staging_path = new_scratch_path(spark, "slices")
    for locations in batches:
        with session_setting(
            spark, _PARALLEL_LISTING_THRESHOLD_KEY, str(ENTRIES_PER_SLICE)
        ):
            batch_df = read_batch(locations)
        # Rebalance because small input files create many tasks that would each write a small file.
        batch_df.hint("rebalance").write.parquet(staging_path, "append")
    return spark.read.schema(batch_df.schema).parquet(staging_path)


def read_folder(
    spark: SparkSession, location: str, load_kind: FileKind | None = None
) -> DataFrame:
    """Read every file under ``location`` as (path, content), with paths relative to it.

    If ``load_kind`` is given, files of other kinds have null content. Unless the folder is read in
    batches, a filter on ``path`` is pushed down to the listing, so excluded files are not opened.
    """
    folder = _validate_input_folder(spark, location)

    def read_batch(locations: list[str]) -> DataFrame:
        scan = spark.read.load(locations, "binaryFile", recursiveFileLookup=True)
        files = _decode_file_contents(scan, folder).unionByName(
            _find_empty_files(scan, folder)
        )
        if load_kind is None:
            return files
        other_paths = _list_input_paths(scan, folder).filter(~load_kind.matches())
        return files.filter(load_kind.matches()).unionByName(
            other_paths, allowMissingColumns=True
        )

    return read_in_batches(spark, folder, read_batch)


def list_empty_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the zero-byte files under ``location`` as (path, content). Spark scans skip them."""
    folder = _validate_input_folder(spark, location)
    scan = spark.read.load(folder.locate(), "binaryFile", recursiveFileLookup=True)
    return _find_empty_files(scan, folder)


def read_folder_stream(
    spark: SparkSession, location: str, batch_size: int = 100_000
) -> DataFrame:
    """Stream the non-empty files that land under ``location`` as (path, content).

    Each file is read once, so producers must finish writing it before giving it its final name.
    """
    folder = _validate_input_folder(spark, location)
    scan = spark.readStream.load(
        folder.locate(),
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        maxFilesPerTrigger=batch_size,
        **FILE_AGE_OPTIONS,
    )
    return _decode_file_contents(scan, folder)


def _validate_input_folder(spark: SparkSession, location: str) -> Folder:
    """Return the folder; raise if it has input in hidden subfolders, which Spark silently skips."""
    folder = Folder(spark, location).require()
    # Only folders have a '.' entry, so probing for a depth does not collect any files.
    for depth in takewhile(lambda depth: folder.holds("*/" * depth + r"\."), count(1)):
        for hidden_level in range(depth):
            parent_glob = (
                "*/" * hidden_level + "[_.]*/" + "*/" * (depth - hidden_level - 1)
            )
            if hidden_files := folder.glob(f"{parent_glob}{{{','.join(FileKind)}}}"):
                raise MissingInputError(
                    f"{hidden_files[0]} in {folder.uri} cannot be read: "
                    "no folder on its path may start with '_' or '.'"
                )
    return folder


def _decode_file_contents(scan: DataFrame, folder: Folder) -> DataFrame:
    return scan.select(
        relative_path(folder).alias("path"), F.col("content").cast("string")
    )


def _find_empty_files(scan: DataFrame, folder: Folder) -> DataFrame:
    skipped = _list_input_paths(scan, folder).join(
        _decode_file_contents(scan, folder), "path", "anti"
    )
    return skipped.withColumn("content", F.lit(""))


def _list_input_paths(scan: DataFrame, folder: Folder) -> DataFrame:
    # Build the DataFrame from the scan's listing in the JVM to avoid copying it through Python.
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(scan._jdf.inputFiles()),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    return DataFrame(uris.toDF(), spark).select(
        relative_path(folder, "value").alias("path")
    )
