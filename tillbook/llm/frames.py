"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_aware_join
from tillbook.storage.scratch import new_scratch_path


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_key(*extra_cols: Column) -> Column:
    """Build a key shared only by duplicate rows, even if ``doc_id`` is null or not unique."""
    return F.struct(
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text", *extra_cols).alias("content"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not a substring of any column name in ``df``."""
    while any(base_name in name.lower() for name in df.columns):
        base_name += "_"
    return base_name


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` (at most one ``fact`` per ``key``) and add ``build_columns(fact)``.

    ``fact`` is null for unmatched rows. Temporary columns never collide with those of ``df``.
    """
    key_name = unique_column_name(df, "_key")
    value_name = unique_column_name(df, "_fact")
    aliased_df = lookup_df.select(
        F.col("key").alias(key_name), F.col("fact").alias(value_name)
    )
    joined_df = skew_aware_join(
        df.withColumn(key_name, join_key), aliased_df, [key_name], "left"
    )
    return joined_df.withColumns(dict(build_columns(F.col(value_name)))).drop(
        key_name, value_name
    )


def filter_documents(
    docs_df: DataFrame,
    input_cols: list[str],
    transform: Callable[[DataFrame], DataFrame],
    condition: Column,
) -> DataFrame:
    """Apply ``transform``, filter on ``condition`` and select the original columns.

    Changes to ``text`` are kept. Columns outside ``input_cols`` are temporarily renamed so that
    columns added by ``transform`` cannot overwrite them.
    """
    prefix = unique_column_name(docs_df, "_own")
    input_names = {name.lower() for name in input_cols}
    aliases = [
        name if name.lower() in input_names else f"{prefix}{index}"
        for index, name in enumerate(docs_df.columns)
    ]
    return (
        transform(docs_df.toDF(*aliases))
        .filter(condition)
        .select(*aliases)
        .toDF(*docs_df.columns)
    )


def top_n_per_group(
    df: DataFrame, group_cols: list[str], order_by: list[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    For ``n`` up to 1,000, Spark applies the group limit within each task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def sample_per_label(
    labelled_df: DataFrame, texts_per_label: int, max_labels: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted labels and up to ``texts_per_label`` (``label``, ``text``) rows for each.

    Sampling is by text hash, so it is deterministic and duplicates count once. Rows with a null
    label are skipped. Raises ``ValueError`` if there are more than ``max_labels`` labels.
    """
    hashed_df = labelled_df.filter("label IS NOT NULL").select(
        "label", "text", (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    counts_df = hashed_df.groupBy("label").agg(F.approx_count_distinct("draw"))
    label_counts = dict(counts_df.limit(max_labels + 1).collect())
    if len(label_counts) > max_labels:
        raise ValueError(
            f"The labelled rows hold more than {max_labels} different labels"
        )

    # Prefilter so only about twice the sample size is shuffled per label, however frequent it is.
    fractions = [
        F.when(F.col("label") == name, 2 * (texts_per_label + 8) / n)
        for name, n in label_counts.items()
    ]
    candidates_df = hashed_df.filter(
        F.col("draw") <= F.coalesce(*fractions, F.lit(0.0))
    ).distinct()
    sample_df = top_n_per_group(
        candidates_df, ["label"], [F.col("draw")], texts_per_label
    )
    return sorted(label_counts), sample_df.select("label", "text")


def stage_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Write ``df`` to scratch storage, bucketed so that a later join on ``key`` won't shuffle it."""
    spark = df.sparkSession
    table_name = f"tillbook_stage_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(n_buckets, key)
    writer.saveAsTable(table_name, path=new_scratch_path(spark, "stage"))
    staged_df = spark.table(table_name)
    # The table is external: its files and the resolved DataFrame outlive the catalog entry.
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df
