"""SQL-style constraint checks that report violations as DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_aware_join


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate values of ``keys`` with their ``row_count``. Nulls compare as equal."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that tests for multiple distinct ``column`` values, including null."""
    value = F.struct(column)
    return F.min(value) != F.max(value)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per required column with its null count, computed in a single pass."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        *(F.count_if(F.isnull(name)).alias(name) for name in columns),
    )
    return counts.unpivot(
        "row_count", list(columns), "column_name", "null_count"
    ).select(
        "column_name",
        "row_count",
        "null_count",
        (F.col("null_count") == 0).alias("passed"),
    )


def check_predicate(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows where ``condition`` is false. A null result passes, as in SQL."""
    return df.filter(~condition)


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per rule that evaluates to false, with the rule's name in ``rule``."""
    failed_rules = F.array(
        *(F.when(~condition, name) for name, condition in rules.items())
    )
    return df.withColumn("rule", F.explode(failed_rules)).dropna(subset="rule")


def check_foreign_key(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``child`` rows whose key is missing from ``parent``. A null key passes, as in SQL."""
    return skew_aware_join(
        child.dropna(subset=list(keys)), parent.select(*keys), keys, "left_anti"
    )
