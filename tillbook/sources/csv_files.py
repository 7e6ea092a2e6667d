"""Read CSV files, resolving columns by name from each file's header.

Spark's CSV reader applies one schema to all files by position, so it silently misaligns columns
when their order varies between files. It also cannot split a file with multiline fields. Files
are therefore read as text and tokenized by ``csv_grammar``, regardless of size or location.
Extra fields are ignored; empty, missing and unparseable values become null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillbook.errors import SchemaMismatchError
from tillbook.functions.text import narrowest_type, parse_as
from tillbook.functions.times import wall_clock
from tillbook.operators.joins import skew_aware_join
from tillbook.sources.csv_grammar import split_fields, split_records
from tillbook.sources.csv_splits import scan_records
from tillbook.storage.scratch import stage

MAX_INFERRED_COLUMNS = 2000


def split_header_and_records(files: DataFrame) -> DataFrame:
    """Return each file's ``path``, ``header`` fields and array of data ``records``."""
    lines = files.select("path", split_records("content").alias("lines"))
    return lines.select(
        "path",
        split_fields(F.get("lines", 0)).alias("header"),
        F.slice("lines", 2, F.array_size("lines")).alias("records"),
    )


def parse_csv_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse (path, content) rows into records with ``src_file`` and the columns of ``schema``."""
    records = (
        split_header_and_records(files)
        .select(
            F.col("path").alias("src_file"), _header_indexes(schema.names), "records"
        )
        # A plain explode would make Spark tokenize each file twice, to filter out empty ones early.
        .select("src_file", "places", F.explode_outer("records").alias("record"))
        .dropna(subset="record")
    )
    return _apply_schema(records, schema)


def scan_csv_files(
    spark: SparkSession, location: str, schema: StructType, names: str = "*.csv"
) -> DataFrame:
    """Like :func:`parse_csv_files`, for files under ``location`` matching the glob ``names``."""
    headers, records = scan_records(spark, location, names)
    field_indexes = headers.select("src_file", _header_indexes(schema.names))
    return _apply_schema(skew_aware_join(records, field_indexes, ["src_file"]), schema)


def scan_csv_inferred(
    spark: SparkSession, location: str, names: str = "*.csv"
) -> DataFrame:
    """Read every column named in any file's header, inferring the narrowest type for each."""
    headers, records = scan_records(spark, location, names)
    positions = (
        headers.select(F.posexplode("header"))
        .groupBy("col")
        .agg(F.min("pos").alias("pos"))
    )
    columns = [
        row.col
        for row in positions.orderBy("pos", "col").take(MAX_INFERRED_COLUMNS + 1)
    ]
    if len(columns) > MAX_INFERRED_COLUMNS:
        raise SchemaMismatchError(
            f"The files in {location} do not seem to have headers"
        )

    indexed_df = skew_aware_join(
        records, headers.select("src_file", _header_indexes(columns)), ["src_file"]
    )
    values = F.transform("places", lambda index: _field_at(index)).alias("values")
    raw_df = stage(
        indexed_df.withColumn("fields", split_fields(F.col("record"))).select(values)
    )
    raw_cols = [F.col("values")[index] for index in range(len(columns))]
    (inferred_types,) = raw_df.agg(F.array(*map(narrowest_type, raw_cols))).first()
    typed_cols = (
        wall_clock(raw_col) if data_type == "timestamp" else raw_col.cast(data_type)
        for raw_col, data_type in zip(raw_cols, inferred_types, strict=True)
    )
    return raw_df.select(*typed_cols).toDF(*columns)


def _header_indexes(names: list[str]) -> Column:
    """Return the zero-based index of each name in ``header``, or -1 if it is missing."""
    indexes = (F.array_position("header", name).cast("int") - 1 for name in names)
    return F.array(*indexes).cast("array<int>").alias("places")


def _field_at(index: Column) -> Column:
    return F.nullif(F.get("fields", index), F.lit(""))


def _apply_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Extract each column of ``schema`` by its header index and parse it as its declared type."""

    def parse_field(index: int, field: StructField) -> Column:
        return parse_as(_field_at(F.col("places")[index]), field.dataType).alias(
            field.name
        )

    fields_df = records.withColumn("fields", split_fields(F.col("record")))
    return fields_df.select(
        "src_file", *(parse_field(*entry) for entry in enumerate(schema))
    )
