"""Skew-resistant window operations for groups of any size.

A window function sorts a whole group in one task, which fails when the data is skewed towards one
product, order or customer. These operators split each ordered group into range *buckets*, evaluate
the window within each bucket in parallel, and carry one summary row per bucket forward to later
buckets. Results are exact.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.times import hour_start
from tillbook.operators.joins import skew_aware_join
from tillbook.storage.scratch import stage

_BLOCKS_PER_DOUBLING = 32


def magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket ID that is non-decreasing in ``value``.

    A bucket spans about 2% of its values' magnitude, so 18-digit numbers need under 4,000 buckets.
    """
    as_double = value.cast("double")
    return F.floor(
        F.signum(as_double) * F.log2(1 + F.abs(as_double)) * _BLOCKS_PER_DOUBLING
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Column, bucket: Column, value_col: str
) -> DataFrame:
    """Add the cumulative ``running_total`` and overall ``group_total`` of ``value_col`` per group.

    ``order_by`` must be unique within ``keys``, and ``bucket`` must be non-decreasing in
    ``order_by``. ``df`` is read twice.
    """
    bucketed = df.withColumn("_block", bucket)
    bucket_keys = [*keys, "_block"]
    group_window = Window.partitionBy(*keys)
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *bucket_keys,
            (F.sum("_sum").over(group_window.orderBy("_block")) - F.col("_sum")).alias(
                "_offset"
            ),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(order_by)
    partial_sums = bucketed.withColumn(
        "_within", F.sum(value_col).over(_cumulative_window(bucket_window))
    )
    return (
        skew_aware_join(partial_sums, offsets, bucket_keys, nulls_match=True)
        .withColumn("running_total", F.col("_offset") + F.col("_within"))
        .drop("_block", "_offset", "_within")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Decimal],
) -> DataFrame:
    """Compute nearest-rank quantiles of ``value_col`` per group, one column per named probability.

    The quantile for probability p is at position ceil(p * n) of the n sorted values. Nulls are
    ignored, and all-null groups produce no row.
    """
    counts = stage(df.dropna(subset=value_col).groupBy(*keys, value_col).count())
    cumulative_counts = with_running_total(
        counts, keys, F.col(value_col), magnitude_bucket(F.col(value_col)), "count"
    )

    def compute_quantile(probability: Decimal) -> Column:
        reaches_rank = F.col("running_total") >= F.col("group_total") * probability
        return F.min(F.when(reaches_rank, F.col(value_col)))

    return cumulative_counts.groupBy(*keys).agg(
        *(compute_quantile(p).alias(name) for name, p in probabilities.items())
    )


def rank_descending(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the count of rows with a higher value. ``df`` is read twice."""
    sort_key = -F.col(value_col)
    counts = df.dropna(subset=value_col).groupBy(value_col).count()
    ranks = with_running_total(
        counts, [], sort_key, magnitude_bucket(sort_key), "count"
    ).select(value_col, (F.col("running_total") - F.col("count") + 1).alias(rank_col))
    return skew_aware_join(df, ranks, [value_col], "left")


def as_of_join(
    df: DataFrame, history: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``latest``: the last ``history`` row with matching keys at or before each row's time.

    ``history`` must be unique on ``keys`` and the wall-clock ``time_col``. ``latest`` is a struct
    of the matched row's time and values, or null if there is no match. ``df`` is read twice.
    """
    join_keys = [*keys, time_col]
    bucket_keys = [*keys, "_block"]
    payload = F.struct(*(name for name in history.columns if name not in keys))
    history_rows = history.select(
        *join_keys, payload.alias("latest"), F.lit(False).alias("_asked")
    )
    probe_rows = (
        df.select(*join_keys).dropna().distinct().withColumn("_asked", F.lit(True))
    )

    bucket_window = Window.partitionBy(*bucket_keys).orderBy(time_col, "_asked")
    timeline = stage(
        history_rows.unionByName(probe_rows, allowMissingColumns=True)
        .dropna(subset=join_keys)
        .withColumn("_block", hour_start(time_col))
        .withColumns(
            {
                "latest": F.last("latest", ignorenulls=True).over(
                    _cumulative_window(bucket_window)
                ),
                "_ends_block": F.lead(time_col).over(bucket_window).isNull(),
            }
        )
        .filter("_asked OR _ends_block")
    )
    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = timeline.filter("_ends_block").select(
        *bucket_keys,
        F.last("latest", ignorenulls=True).over(prior_buckets_window).alias("_carried"),
    )
    matches = skew_aware_join(
        timeline.filter("_asked"), carried_forward, bucket_keys
    ).select(*join_keys, F.coalesce("latest", "_carried").alias("latest"))
    return skew_aware_join(df, matches, join_keys, "left")


def with_previous_row(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``previous``: a struct of the ``order_by`` columns of the preceding row in sort order.

    ``order_by`` must be unique. Buckets are equal-sized range partitions, so they stay small even
    when many rows differ only in the last sort column.
    """
    # Range bounds are sampled. Stage the result so both reads below see the same bounds.
    bucketed = stage(
        df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )
    sort_key = F.struct(*order_by)
    carried_forward = (
        bucketed.groupBy("_block")
        .agg(F.max(sort_key).alias("_last"))
        .select(
            "_block", F.lag("_last").over(Window.orderBy("_block")).alias("_carried")
        )
    )
    lagged = bucketed.withColumn(
        "previous",
        F.lag(sort_key).over(Window.partitionBy("_block").orderBy(*order_by)),
    )
    return (
        lagged.join(carried_forward, "_block")
        .withColumn("previous", F.coalesce("previous", "_carried"))
        .drop("_block", "_carried")
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
