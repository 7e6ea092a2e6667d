"""Compute and apply change sets between versions of a keyed table. Comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_aware_join, outer_join_with_presence


def diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed key, with its ``action`` and ``old_*`` and ``new_*`` values.

    The action is 'insert', 'update' or 'delete'.
    """
    value_columns = [name for name in old.columns if name not in keys]
    old_values, new_values = (
        F.struct(*(F.col(prefix + name).alias(name) for name in value_columns))
        for prefix in ("old_", "new_")
    )
    action = (
        F.when(F.col("presence") == "right_only", "insert")
        .when(F.col("presence") == "left_only", "delete")
        .when(old_values != new_values, "update")
    )
    joined = outer_join_with_presence(old, new, keys, ("old_", "new_"))
    return joined.withColumn("action", action).drop("presence").dropna(subset="action")


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the inserts, updates and deletes from a :func:`diff` change set to ``target``."""
    value_columns = [
        F.col(f"new_{name}").alias(name) for name in target.columns if name not in keys
    ]
    upserts = changes.filter(F.col("action") != "delete").select(*keys, *value_columns)
    return anti_join(target, changes, keys).unionByName(upserts)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing any existing rows with a matching key."""
    return anti_join(target, source, keys).unionByName(source)


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have no matching key in ``right``."""
    return skew_aware_join(
        left, right.select(*keys), keys, "left_anti", nulls_match=True
    )
