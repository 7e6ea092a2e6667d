"""Read exported daily CSV files in either layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import SchemaMismatchError
from tillbook.operators.shaping import conform_to_schema
from tillbook.schemas import (
    EXPORT_PREFIX,
    EXPORT_SEPARATOR,
    EXPORTED_SUMMARY,
    SUMMARY,
    TEXT,
    struct,
)
from tillbook.sources.csv_grammar import split_records
from tillbook.sources.files import relative_path
from tillbook.storage.filesystem import Folder
from tillbook.storage.scratch import stage


def read_export(
    spark: SparkSession, location: str, file_glob: str = "*.csv"
) -> DataFrame:
    """Read the daily files in ``location`` that match ``file_glob``, adding a ``path`` column.

    Raises if a file lacks the expected header or has a record that does not match the schema.
    """
    folder = Folder(spark, location).require()
    scan = spark.read.csv(
        folder.locate(),
        struct(EXPORTED_SUMMARY, unparsed=TEXT),
        sep=EXPORT_SEPARATOR,
        escape='"',
        multiLine=True,
        columnNameOfCorruptRecord="unparsed",
        # With a non-default null marker, an empty field is null but a quoted one stays a string.
        nullValue="\ufffe",
        recursiveFileLookup=True,
        pathGlobFilter=file_glob,
    )
    records = stage(
        _filter_daily_files(scan.select(relative_path(folder).alias("path"), "*"))
    )

    # In a valid file, the header is the only record that fails to parse.
    is_header = F.col("unparsed") == EXPORT_SEPARATOR.join(SUMMARY.names)
    is_valid = (F.count("unparsed") == 1) & (F.count_if(is_header) == 1)
    if (
        invalid := records.groupBy("path")
        .agg(is_valid.alias("sound"))
        .filter("NOT sound")
        .first()
    ):
        raise SchemaMismatchError(
            f"{invalid.path} in {location} has other columns or types"
        )
    return records.filter(F.isnull("unparsed")).drop("unparsed")


def read_exported_summary(spark: SparkSession, location: str) -> DataFrame:
    """Read the daily report exported to ``location``, conformed to the summary schema."""
    return conform_to_schema(read_export(spark, location), SUMMARY)


def read_export_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the daily files as raw (file_name, line_no, line) records; the header is line 1."""
    folder = Folder(spark, location).require()
    files = spark.read.text(
        folder.locate(),
        wholetext=True,
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    records = F.posexplode(split_records("value", EXPORT_SEPARATOR)).alias(
        "index", "line"
    )
    return (
        _filter_daily_files(files.withColumn("path", relative_path(folder)))
        .select("path", records)
        .select(
            F.col("path").alias("file_name"),
            (F.col("index").cast("bigint") + 1).alias("line_no"),
            "line",
        )
    )


def _filter_daily_files(df: DataFrame) -> DataFrame:
    return df.filter(F.col("path").startswith(EXPORT_PREFIX))
