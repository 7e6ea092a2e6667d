"""The warehouse: a folder of Parquet tables that are also registered in Spark's catalog."""

import hashlib
import json
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.errors import ConfigurationError
from tillbook.session import parallelism
from tillbook.storage.filesystem import Folder

_METADATA_FOLDER = "_tables"
_NOTES_PATH = f"{_METADATA_FOLDER}/notes.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and storage layout of a table.

    ``bookkeeping`` holds metadata columns that are stored but only read on request. ``bucket_by``
    is a (column, bucket count) pair; joins and aggregations on that column avoid a shuffle.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    bookkeeping: StructType = field(default_factory=StructType)
    bucket_by: tuple[str, int] | None = None

    def per_load(self) -> Self:
        """Return a copy of this spec that is also partitioned by the load ID, ``loaded_by``."""
        schema = schemas.struct(self.schema, loaded_by=schemas.TEXT)
        return replace(
            self, schema=schema, partition_by=(*self.partition_by, "loaded_by")
        )


ORDERS_CLEAN = TableSpec(
    "orders_clean",
    schemas.ORDERS_CLEAN,
    ("date",),
    schemas.struct(src_file=schemas.TEXT, src_pos=schemas.COUNT, date=schemas.DATE),
)
# First occurrences with no active customer. Used to drop later duplicates, and may be restored.
ORDERS_DROPPED = replace(ORDERS_CLEAN, name="orders_dropped")
REFUNDS = TableSpec(
    "refunds", schemas.REFUNDS, ("date",), schemas.struct(date=schemas.DATE)
)
DAILY_CITY_SALES = TableSpec("daily_city_sales", schemas.SUMMARY, ("date",))
REJECTED_ITEMS = TableSpec("rejected_items", schemas.REJECTED_ITEMS)
UNREADABLE_FILES = TableSpec("unreadable_files", schemas.struct(path=schemas.TEXT))
ACTIVE_CUSTOMERS = TableSpec("active_customers", schemas.CUSTOMER_LOOKUP)


class Table:
    """A warehouse table. Use :meth:`Warehouse.table` to get an instance."""

    def __init__(self, warehouse: "Warehouse", spec: TableSpec) -> None:
        self.name = f"`{warehouse.database}`.{spec.name}"
        self.spec = spec
        self.warehouse = warehouse
        self._spark = warehouse.spark
        self._folder = Folder(self._spark, f"{warehouse.location}/{spec.name}")
        self._columns = schemas.struct(spec.schema, spec.bookkeeping)
        self._values = [
            name for name in self._columns.names if name not in spec.partition_by
        ]

    def create(self) -> None:
        """Create the table if it does not exist, and register data written by earlier runs."""
        folder_existed = self._claim_folder()
        layout = []
        if self.spec.partition_by:
            layout.append(f"PARTITIONED BY ({', '.join(self.spec.partition_by)})")
        if self.spec.bucket_by:
            layout.append(
                "CLUSTERED BY ({}) INTO {} BUCKETS".format(*self.spec.bucket_by)
            )
        self._spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({self._columns.toDDL()})
            USING parquet
            OPTIONS (
                '__globPaths__' 'false',
                'compression' 'zstd',
                'partitionOverwriteMode' 'dynamic',
                'mapreduce.fileoutputcommitter.marksuccessfuljobs' 'true'
            )
            {" ".join(layout)}
            LOCATION :location
            """,
            args={"location": self._folder.uri},
        )
        if folder_existed and self.spec.partition_by:
            self._spark.catalog.recoverPartitions(self.name)

    def refresh(self) -> None:
        """Invalidate the session's cached file listing for the table."""
        self._spark.catalog.refreshTable(self.name)

    def read(self, *, bookkeeping: bool = False) -> DataFrame:
        """Refresh the table and return its current rows."""
        self.refresh()
        schema = self._columns if bookkeeping else self.spec.schema
        return self._spark.table(self.name).select(*schema.names)

    def is_complete(self) -> bool:
        """Return whether the table has had a full overwrite and the latest one completed."""
        if self.spec.partition_by:
            return self.warehouse.note(f"{self.spec.name}_complete", False)
        return self._folder.exists("_SUCCESS")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._insert(df, overwrite=False)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if unpartitioned."""
        self._insert(df, overwrite=True)

    def replace_all(self, df: DataFrame) -> int:
        """Overwrite the whole table (at most one partition column) and return the row count."""
        if not self.spec.partition_by:
            observation = Observation()
            self.replace(df.observe(observation, F.count("*").alias("rows")))
            return observation.get["rows"]
        self.warehouse.set_notes({f"{self.spec.name}_complete": False})
        row_count = self.replace_partitions(df, self.partition_values())
        self.warehouse.set_notes({f"{self.spec.name}_complete": True})
        return row_count

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[object], *, grouped: bool = False
    ) -> int:
        """Like :meth:`replace`, but also truncate any of ``partitions`` that are not in ``df``.

        Rows are rebalanced so a small partition is written as one file and a large one by many
        tasks. Set ``grouped`` to skip this if they are already partitioned. Returns the row count.
        """
        (column,) = self.spec.partition_by
        label = F.coalesce(F.col(column).cast("string"), F.lit(_NULL_PARTITION))
        metrics = F.count("*").alias("rows"), F.to_json(F.collect_set(label)).alias(
            "labels"
        )
        observation = Observation()
        df = df if grouped else df.hint("rebalance", column)
        self.replace(df.observe(observation, *metrics))
        written_partitions = json.loads(observation.get["labels"])
        if missing := set(map(_partition_label, partitions)).difference(
            written_partitions
        ):
            self.empty_partitions(missing)
        return observation.get["rows"]

    def replace_load(self, df: DataFrame, load_id: str) -> None:
        """Idempotently write ``df`` under ``load_id`` in a table partitioned by load."""
        self.replace(df.withColumn("loaded_by", F.lit(load_id)))

    def partition_values(self) -> set[str]:
        """Return the values of the first partition column as strings, without reading data."""
        partitions = self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            unquote(row.partition.split("/")[0].partition("=")[2]) for row in partitions
        }

    def non_null_partition_values(self) -> set[str]:
        """Like :meth:`partition_values`, but exclude the default partition used for nulls."""
        return self.partition_values() - {_NULL_PARTITION}

    def empty_partitions(self, partitions: Iterable[object]) -> None:
        """Truncate the given partitions. The table must have exactly one partition column."""
        (column,) = self.spec.partition_by
        existing = self.partition_values()
        to_truncate = existing.intersection(map(_partition_label, partitions))
        if len(to_truncate) == len(existing) > 1:
            # A single static overwrite truncates all partitions at once.
            writer = self._spark.range(0).to(self._columns).write.partitionBy(column)
            writer.option("partitionOverwriteMode", "static").parquet(
                self._folder.uri, "overwrite"
            )
            self._spark.sql(f"REPAIR TABLE {self.name} DROP PARTITIONS")
            return
        empty_query = f"SELECT {', '.join('NULL' for _ in self._values)} WHERE false"
        for value in to_truncate:
            self._spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({column} = :value) {empty_query}",
                args={"value": None if value == _NULL_PARTITION else value},
            )

    def _claim_folder(self) -> bool:
        """Create the table folder and its ownership marker; return whether the folder existed."""
        existed = self._folder.exists()
        marker_path = f"../{_METADATA_FOLDER}/{self.spec.name}"
        # An overwrite deletes everything in the folder, so reject folders that are not ours.
        if existed and not self._folder.exists(marker_path):
            raise ConfigurationError(
                f"{self._folder.uri} exists, but is not a warehouse table"
            )
        self._folder.create(marker_path)
        self._folder.create()
        return existed

    def _insert(self, df: DataFrame, *, overwrite: bool) -> None:
        df = df.select(*self._values, *self.spec.partition_by)
        if self.spec.bucket_by:
            # Without repartitioning, every task would write a file for every bucket.
            column, num_buckets = self.spec.bucket_by
            df = df.repartition(num_buckets, column)
        df.write.insertInto(self.name, overwrite)


class Warehouse:
    """The tables stored in ``location``, exposed to SQL as ``<database>.<table>``.

    The folder is the only state shared between jobs: each new session registers the tables in it.
    Only one job may write at a time. ``buckets`` is the minimum bucket count for a new index.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.uri
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"tillbook_{digest[:16]}"
        self.buckets = buckets or parallelism(spark)
        self._tables: dict[str, Table] = {}
        # Steps within a job may run concurrently.
        self._lock = threading.RLock()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :location",
            args={"location": self.location},
        )
        registered = unquote(
            spark.catalog.getDatabase(f"`{self.database}`").locationUri
        )
        if Folder(spark, registered).uri != self.location:
            raise ConfigurationError(
                f"The database {self.database} already lies in {registered}"
            )

    def table(self, spec: TableSpec) -> Table:
        """Return the table described by ``spec``, creating it if it does not exist."""
        with self._lock:
            if spec.name not in self._tables:
                table = Table(self, spec)
                table.create()
                self._tables[spec.name] = table
        return self._tables[spec.name]

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value that an earlier step or job stored with :meth:`set_notes`."""
        with self._lock:
            return self._notes().get(key, default)

    def set_notes(self, updates: dict[str, Any]) -> None:
        """Atomically merge ``updates`` into the JSON metadata stored alongside the tables."""
        with self._lock:
            self._folder.write_text(_NOTES_PATH, json.dumps(self._notes() | updates))

    @contextmanager
    def loading(self) -> Iterator[None]:
        """Flag the tables as mutually inconsistent until the block completes successfully."""
        self.set_notes({"loading": True})
        yield
        self.set_notes({"loading": False})

    def _notes(self) -> dict[str, Any]:
        return (
            json.loads(self._folder.read_text(_NOTES_PATH))
            if self._folder.exists(_NOTES_PATH)
            else {}
        )


def _partition_label(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)
