"""Working directory for a query's output tables and files."""

from functools import cached_property

from pyspark.sql import SparkSession

from tillbook.plans.publishing import Publisher
from tillbook.sinks.warehouse import Warehouse
from tillbook.storage.scratch import register_scope_cleanup, new_scratch_path
from tillbook.streaming.runner import Schedule


class Workspace:
    """A warehouse, a daily export directory and streaming checkpoints under one ``location``."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self._spark = spark
        self._is_scratch = not location
        self.location = str(location or new_scratch_path(spark, "work"))
        self.output_dir = f"{self.location}/daily_summary"

    @cached_property
    def warehouse(self) -> Warehouse:
        """The output warehouse. In a scratch workspace, its database is dropped on cleanup."""
        warehouse = Warehouse(self._spark, f"{self.location}/warehouse")
        if self._is_scratch:
            register_scope_cleanup(
                lambda: self._spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
            )
        return warehouse

    @cached_property
    def publisher(self) -> Publisher:
        """The publisher that writes the daily report to the warehouse and ``output_dir``."""
        return Publisher(self.warehouse, self.output_dir)

    def schedule(self, stream_name: str) -> Schedule:
        """Return the config for a checkpointed stream that processes new input and then stops."""
        return Schedule(f"{self.location}/checkpoints/{stream_name}")
