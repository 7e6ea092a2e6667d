"""Batch and streaming readers for the raw Parquet tables in a data folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.sources.files import FILE_AGE_OPTIONS

TABLE_SCHEMAS = {
    "raw_orders": schemas.RAW_ORDERS,
    "raw_customers": schemas.RAW_CUSTOMERS,
    "prior_customers": schemas.RAW_CUSTOMERS,
    "raw_refunds": schemas.RAW_REFUNDS,
    "refund_deliveries": schemas.REFUND_DELIVERIES,
    "input_files": schemas.INPUT_FILES,
    "legacy_export": schemas.EXPORT,
    "migrated_export": schemas.EXPORT,
}

DEFAULT_BATCH_BYTES = 64 * 1024**3


def repartition_if_needed(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition across all cores if ``df`` has so few partitions that most would be idle.

    Large inputs are returned unchanged to avoid the shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if 4 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


class RawTables:
    """Reader for the tables at ``<data_dir>/<name>.parquet``, each a single file or a folder."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        reader = self._spark.read.schema(TABLE_SCHEMAS[name])
        return reader.parquet(f"{self._data_dir}/{name}.parquet")

    def stream(self, name: str, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Stream a table in micro-batches of about ``batch_bytes``, and at least one file each."""
        reader = self._spark.readStream.schema(TABLE_SCHEMAS[name])
        # Use a glob so that a single file also matches; a plain path would have to be a folder.
        pattern = f"{self._data_dir}/{{{name}}}.parquet"
        return reader.options(
            maxBytesPerTrigger=batch_bytes, **FILE_AGE_OPTIONS
        ).parquet(pattern)

    @cached_property
    def orders(self) -> DataFrame:
        """Raw order documents, repartitioned if needed to process their items in parallel."""
        return repartition_if_needed(self.read("raw_orders"), *schemas.ARRIVAL_ORDER)

    @cached_property
    def customers(self) -> DataFrame:
        """Records from the current customer file."""
        return self.read("raw_customers")

    @cached_property
    def prior_customers(self) -> DataFrame:
        """Records from the previous customer file."""
        return self.read("prior_customers")

    @cached_property
    def refunds(self) -> DataFrame:
        """Records from the refund file."""
        return self.read("raw_refunds")

    @cached_property
    def input_files(self) -> DataFrame:
        """Unparsed files as (path, content), repartitioned if needed for parallel parsing."""
        return repartition_if_needed(self.read("input_files"), "path")

    @cached_property
    def exports(self) -> tuple[DataFrame, DataFrame]:
        """Archived summary lines from the legacy and migrated systems."""
        return self.read("legacy_export"), self.read("migrated_export")
