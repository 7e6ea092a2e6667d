"""Input for the file-based jobs: order, customer and refund files in any number of folders."""

import datetime as dt
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.errors import MissingInputError
from tillbook.schemas import CSV_COLUMNS, CUSTOMER_FILE, REFUND_FILE
from tillbook.session import run_concurrently
from tillbook.sources import csv_files, order_files
from tillbook.sources.files import FileKind, file_name, is_csv_file, read_folder
from tillbook.storage.scratch import staged_files_exist, stage


@dataclass(frozen=True)
class Delivery:
    """A set of delivered files, read with the declared schemas.

    ``files`` holds them as (path, content) rows, as in an archive table. A delivery created with
    :meth:`from_folder` instead scans its CSV files directly from ``location``, in input splits.
    """

    files: DataFrame
    location: str | None = None
    _shared_csv: DataFrame | None = field(default=None, repr=False, compare=False)

    @classmethod
    def from_folder(cls, spark: SparkSession, location: str) -> Self:
        """Create a delivery from the files in ``location`` and all its subfolders."""
        return cls(read_folder(spark, location, FileKind.ORDERS), location)

    def require(self, *kinds: FileKind) -> Self:
        """Raise unless there is a file of each given kind. Defaults to all kinds."""
        if missing := [kind for kind in kinds or FileKind if kind not in self._kinds]:
            raise MissingInputError(f"The input holds no {' and no '.join(missing)}")
        return self

    def parse_all(self) -> Self:
        """Require every file kind, then parse the order and CSV files concurrently."""
        self.require()
        tasks = [lambda: self._parsed_orders, lambda: self._parsed_csv]
        run_concurrently(self.files.sparkSession, tasks)
        return self

    def only_orders_of(self, day: dt.date) -> Self:
        """Return a copy of this delivery with its order files filtered to ``day``.

        If the customer and refund files are already parsed, the copy reuses their records.
        """
        matches_day = file_name() == FileKind.ORDERS.replace("*", day.isoformat())
        files = self.files.filter(matches_day | ~FileKind.ORDERS.matches())
        return replace(self, files=files, _shared_csv=vars(self).get("_parsed_csv"))

    @property
    def orders(self) -> DataFrame:
        """The documents of all readable order files, with their source file and position."""
        return order_files.documents(self._parsed_orders)

    @property
    def unreadable_files(self) -> DataFrame:
        """The ``path`` of each order file that is not a single valid JSON array."""
        return order_files.unreadable_files(self._parsed_orders)

    @property
    def customers(self) -> DataFrame:
        """The records of all customer files, with their ``src_file``."""
        return self._records(FileKind.CUSTOMERS, CUSTOMER_FILE)

    @property
    def refunds(self) -> DataFrame:
        """The records of all refund files, with their ``src_file``."""
        return self._records(FileKind.REFUNDS, REFUND_FILE)

    @cached_property
    def _kinds(self) -> set[FileKind]:
        flags = self.files.agg(
            *(F.bool_or(kind.matches()).alias(kind.name) for kind in FileKind)
        )
        is_present = flags.first()
        return {kind for kind in FileKind if is_present[kind.name]}

    # Cached because parsing is the most expensive step of a load and jobs reuse its results.

    @cached_property
    def _parsed_orders(self) -> DataFrame:
        return order_files.parse_order_files(self.files)

    @cached_property
    def _parsed_csv(self) -> DataFrame:
        if self._shared_csv is not None and staged_files_exist(self._shared_csv):
            return self._shared_csv
        if self.location is None:
            return stage(
                csv_files.parse_csv_files(self.files.filter(is_csv_file()), CSV_COLUMNS)
            )
        spark = self.files.sparkSession
        file_glob = f"{{{FileKind.CUSTOMERS},{FileKind.REFUNDS}}}"
        return stage(
            csv_files.scan_csv_files(spark, self.location, CSV_COLUMNS, file_glob)
        )

    def _records(self, kind: FileKind, schema: StructType) -> DataFrame:
        return self._parsed_csv.filter(kind.matches("src_file")).select(
            "src_file", *schema.names
        )
