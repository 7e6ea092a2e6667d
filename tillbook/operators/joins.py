"""Skew-aware and null-safe equi-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASHED_BYTES_PER_TASK = 32 * 1024**2


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on the shared columns ``keys``, handling key skew in ``left``.

    Spark broadcasts ``right`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions across tasks, but only if both inputs come directly from a shuffle
    and no downstream operator relies on their partitioning. That fails in the common case where
    ``right`` is aggregated by the same keys. Adding the keys' hash to the join condition forces
    a separate partitioning, so the skew optimisation always applies.
    """
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(f"The keys {list(keys)} must have the same types on both sides")
    key_aliases = _right_key_aliases(keys)
    conditions = [F.hash(*keys) == F.hash(*key_aliases.values())] + [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if nulls_match
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_in_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def with_hash_join_hint(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a ``lookup`` with unique keys, to avoid sorting the other side.

    Any number of rows for a hot key can then stream through their task. No hint is added if the
    lookup can be broadcast, or if its partitions might not fit in memory.
    """
    num_partitions = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if (
        fits_broadcast(lookup)
        or _estimate_size_in_bytes(lookup) > num_partitions * _HASHED_BYTES_PER_TASK
    ):
        return lookup
    return lookup.hint("shuffle_hash")


def rebalance_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Shuffle ``rows`` into partitions of bounded size before a high-cardinality aggregation.

    Rows with the same ``key`` are co-located, but a hot key can still be split: the shuffle uses
    the key's hash, so no downstream operator relies on its partitioning.
    """
    return (
        rows.withColumn("_share", F.hash(key))
        .hint("rebalance", "_share")
        .drop("_share")
    )


def outer_join_with_presence(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    prefixes: tuple[str, str] = ("left_", "right_"),
) -> DataFrame:
    """Perform a null-safe full outer join of two tables with unique ``keys``.

    Non-key columns get their side's prefix. ``presence`` is 'both', 'left_only' or 'right_only'.
    """
    key_aliases = _right_key_aliases(keys)

    def prefix_columns(df: DataFrame, prefix: str, indicator_col: str) -> DataFrame:
        value_cols = [
            F.col(name).alias(prefix + name) for name in df.columns if name not in keys
        ]
        return df.select(*keys, *value_cols, F.lit(True).alias(indicator_col))

    joined = prefix_columns(left, prefixes[0], "_in_left").join(
        prefix_columns(right, prefixes[1], "_in_right").withColumnsRenamed(key_aliases),
        [
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in key_aliases.items()
        ],
        "full",
    )
    presence = (
        F.when(F.col("_in_right").isNull(), "left_only")
        .when(F.col("_in_left").isNull(), "right_only")
        .otherwise("both")
    )
    merged_keys = {
        key: F.coalesce(key, right_key) for key, right_key in key_aliases.items()
    }
    return joined.withColumns({**merged_keys, "presence": presence}).drop(
        "_in_left", "_in_right", *key_aliases.values()
    )


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _right_key_aliases(keys: Sequence[str]) -> dict[str, str]:
    return {key: f"_right_{key}" for key in keys}
