"""Compact the small files written by daily loads into a few files per order date.

Loads arrive in a landing table partitioned by load. Compaction moves them into a table
partitioned by order date, rewriting only the partitions that receive new rows.

An interrupted run neither loses nor duplicates rows. Landed files remain the source of truth for
their loads until the new files are verified. Existing rows in the affected partitions are first
backed up to a *pending* table. A checkpoint, stored as a warehouse note, lists the ``days`` that
the next run must restore from that backup, or the ``loads`` whose partitions it must truncate.
"""

import datetime as dt
import logging
from collections import Counter
from collections.abc import Iterable
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tillbook import schemas
from tillbook.errors import TillbookError
from tillbook.functions.times import wall_clock
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.shaping import on_days
from tillbook.session import few_listing_tasks, parallelism, session_setting
from tillbook.sinks.warehouse import Table, TableSpec

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000

# Each write task sorts its rows by date. About this many can be sorted without spilling.
_ROWS_PER_TASK = 250_000

# (row count, sum of row hashes)
_Checksum = tuple[int, int]


class OrderArchive:
    """The raw orders of a load-partitioned table, covering compacted and uncompacted rows.

    A repeated load, such as a replayed streaming batch, replaces its earlier rows.
    """

    def __init__(self, landing_table: Table) -> None:
        self._landed = landing_table
        self._warehouse = landing_table.warehouse
        name = landing_table.spec.name
        schema = schemas.struct(landing_table.spec.schema, date=schemas.DATE)
        self._note = f"{name}_compaction"
        self._pending = self._warehouse.table(TableSpec(f"{name}_pending", schema))
        self.by_date = self._warehouse.table(
            TableSpec(f"{name}_by_date", schema, ("date",))
        )

    def read(self) -> DataFrame:
        """Return each row exactly once with its ``date``, even after an interrupted compaction."""
        landed = _with_partition_date(self._landed.read())
        compacted = self.by_date.read()
        if checkpoint := self._warehouse.note(self._note):
            landed = landed.filter(
                ~F.col("loaded_by").isin(checkpoint["loads"]).eqNullSafe(True)
            )
            has_backup = _day_label().isin(checkpoint["days"])
            compacted = compacted.filter(~has_backup).union(
                self._pending.read().filter(has_backup)
            )
        return _upsert_loads(compacted, landed)

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Move all landed rows into date-partitioned files of at most ``rows_per_file`` rows.

        A partition with n rows has at most ceil(2n / ``rows_per_file``) files.
        """
        with few_listing_tasks(self._warehouse.spark):
            self._finish(rows_per_file)
            if load_ids := self._rewrite_dates(rows_per_file):
                self._warehouse.set_notes({self._note: {"loads": load_ids, "days": []}})
                self._finish(rows_per_file)

    def _rewrite_dates(self, rows_per_file: int) -> list[str]:
        """Merge landed files into date partitions, scanning them twice; return their load IDs."""
        df = _with_partition_date(self._landed.read())
        counts, hash_sum, load_ids = _compute_daily_counts_and_checksum(df)
        if not (
            non_null_load_ids := [
                load_id for load_id in load_ids if load_id is not None
            ]
        ):
            return []
        compacted = on_days(self.by_date.read(), _parse_day_labels(counts))
        if not compacted.isEmpty():
            retained_counts, retained_hash_sum = self._save_other_loads(
                compacted, load_ids
            )
            df = self._pending.read().union(df)
            counts = counts + retained_counts
            hash_sum = hash_sum + retained_hash_sum
        self._store(df, counts, hash_sum, rows_per_file)
        log.info("Compacted %d loads into %d dates", len(load_ids), len(counts))
        return non_null_load_ids

    def _save_other_loads(
        self, compacted: DataFrame, load_ids: list[str | None]
    ) -> tuple[Counter[str], int]:
        """Write a verified backup of the ``compacted`` rows that ``load_ids`` do not replace."""
        load_ids_df = self._warehouse.spark.createDataFrame(
            zip(load_ids), "loaded_by string"
        )
        retained = skew_aware_join(
            compacted, F.broadcast(load_ids_df), ["loaded_by"], "anti", nulls_match=True
        )
        counts, hash_sum, _ = _compute_daily_counts_and_checksum(retained)
        self._pending.replace(retained)
        _verify_checksum((counts.total(), hash_sum), self._pending.read())
        self._warehouse.set_notes({self._note: {"loads": [], "days": list(counts)}})
        return counts, hash_sum

    def _store(
        self, df: DataFrame, counts: Counter[str], hash_sum: int, rows_per_file: int
    ) -> None:
        """Overwrite the date partitions present in ``df`` and verify the new files."""
        spark = self._warehouse.spark
        with session_setting(
            spark, "spark.sql.files.maxRecordsPerFile", str(rows_per_file)
        ):
            self.by_date.replace(_repartition_by_file_size(df, counts, rows_per_file))
        _verify_checksum(
            (counts.total(), hash_sum),
            on_days(self.by_date.read(), _parse_day_labels(counts)),
        )

    def _finish(self, rows_per_file: int) -> None:
        if not (checkpoint := self._warehouse.note(self._note)):
            return
        if checkpoint["days"]:
            backup = self._pending.read()
            counts, hash_sum, _ = _compute_daily_counts_and_checksum(backup)
            self._store(backup, counts, hash_sum, rows_per_file)
        self._landed.empty_partitions(checkpoint["loads"])
        self._warehouse.set_notes({self._note: None})
        self._pending.replace(self.by_date.read().filter("false"))


def _with_partition_date(landed: DataFrame) -> DataFrame:
    """Add the ``date`` partition column, leaving the raw ``created_at`` unchanged."""
    return landed.withColumn("date", F.to_date(wall_clock("created_at")))


def _upsert_loads(compacted: DataFrame, landed: DataFrame) -> DataFrame:
    load_ids_df = landed.select("loaded_by").distinct()
    retained = skew_aware_join(
        compacted, load_ids_df, ["loaded_by"], "anti", nulls_match=True
    )
    return retained.unionByName(landed)


def _day_label() -> Column:
    return F.coalesce(F.col("date").cast("string"), F.lit(""))


def _parse_day_labels(labels: Iterable[str]) -> list[dt.date | None]:
    return [dt.date.fromisoformat(label) if label else None for label in labels]


def _repartition_by_file_size(
    df: DataFrame, counts: Counter[str], rows_per_file: int
) -> DataFrame:
    """Hash each date into one bucket per full file, so each writes at most one partial file."""
    spark = df.sparkSession
    bucket_counts = [max(count // rows_per_file, 1) for count in counts.values()]
    buckets_per_date = pa.table(
        {
            "date": pa.array(_parse_day_labels(counts), pa.date32()),
            "parts": bucket_counts,
        }
    )
    bucket_lookup = F.broadcast(spark.createDataFrame(buckets_per_date))
    joined = skew_aware_join(df, bucket_lookup, ["date"], nulls_match=True)
    bucket = F.pmod(F.xxhash64(*schemas.ARRIVAL_ORDER), F.col("parts"))
    num_partitions = max(parallelism(spark), counts.total() // _ROWS_PER_TASK)
    return joined.repartition(num_partitions, "date", bucket)


def _compute_checksum(df: DataFrame) -> _Checksum:
    count, hash_sum = _with_row_hash(df).agg(F.count("*"), F.sum("digest")).first()
    return count, int(hash_sum or 0)


def _compute_daily_counts_and_checksum(
    df: DataFrame,
) -> tuple[Counter[str], int, list[str | None]]:
    """Compute row counts per day label, the sum of row hashes and the load IDs in one pass."""
    labelled = _with_row_hash(df).withColumn("day", _day_label())
    grouped = labelled.groupingSets([["day"], ["loaded_by"]], "day", "loaded_by")
    totals = grouped.agg(
        F.count("*").alias("rows"), F.sum("digest").alias("digest")
    ).collect()
    daily_totals = [row for row in totals if row.day is not None]
    load_ids = [row.loaded_by for row in totals if row.day is None]
    return (
        Counter({row.day: row.rows for row in daily_totals}),
        sum(int(row.digest) for row in daily_totals),
        load_ids,
    )


def _with_row_hash(df: DataFrame) -> DataFrame:
    row = F.struct(*df.columns)
    # xxhash64 skips nulls. JSON captures their positions, but is too expensive for every row.
    row_json = F.when(_contains_null(row, df.schema), F.to_json(row))
    return df.withColumn("digest", F.xxhash64(row, row_json).cast("decimal(28)"))


def _contains_null(value: Column, data_type: DataType) -> Column:
    nested_checks = []
    if isinstance(data_type, StructType):
        nested_checks = [
            _contains_null(value[field.name], field.dataType) for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        nested_checks = [
            F.exists(
                value, lambda element: _contains_null(element, data_type.elementType)
            )
        ]
    return reduce(or_, nested_checks, value.isNull())


def _verify_checksum(expected: _Checksum, df: DataFrame) -> None:
    if _compute_checksum(df) != expected:
        raise TillbookError(
            "The compacted files do not hold the same rows; the old ones are kept"
        )
