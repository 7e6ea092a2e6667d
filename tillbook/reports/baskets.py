"""Market basket analysis. All counts are exact and include baskets of every size.

Baskets with identical SKUs are deduplicated into one *SKU set*, weighted by its basket count.
"""

import math
from fractions import Fraction
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero
from tillbook.functions.orders import valid_items
from tillbook.operators.joins import skew_aware_join
from tillbook.session import parallelism
from tillbook.storage.scratch import stage

MIN_BASKETS = 5
MIN_SUPPORT = Fraction(1, 1000)
TILE_SIZE = 64

# A SKU set that spans more than this many tiles is considered large.
_LARGE_SET_TILES = 16


def sku_pair_affinity(
    baskets: DataFrame, min_baskets: int = MIN_BASKETS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return SKU pairs found in at least ``min_baskets`` baskets, with confidence and lift.

    Fewer than ``min_baskets`` large baskets cannot make a pair frequent on their own, so their
    pairs are never enumerated. They only add to the counts of pairs found in other baskets.
    """
    sku_sets, total_baskets = _build_sku_sets(baskets)
    frequent_skus = stage(_find_frequent_skus(sku_sets, min_baskets))
    large_weights = _collect_largest_sets(
        sku_sets, _LARGE_SET_TILES * tile_size, max_weight=min_baskets - 1
    )
    is_large = F.col("set_id").isin(list(large_weights))
    large_baskets_by_sku = (
        sku_sets.filter(is_large)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "weight")))
        .select(
            F.explode("skus").alias("sku"), F.struct("set_id", "copy").alias("giant")
        )
        .groupBy("sku")
        .agg(F.collect_list("giant").alias("giants"))
    )
    sku_stats = frequent_skus.join(large_baskets_by_sku, "sku", "left")

    pairs = _count_pairs(sku_sets.filter(~is_large), frequent_skus, tile_size)
    pairs = pairs.filter(F.col("baskets") >= min_baskets - sum(large_weights.values()))
    for suffix in ("_a", "_b"):
        suffixed_stats = sku_stats.toDF(*(name + suffix for name in sku_stats.columns))
        pairs = skew_aware_join(pairs, suffixed_stats, [f"sku{suffix}"])

    shared_large_count = coalesce_zero(
        F.array_size(F.array_intersect("giants_a", "giants_b"))
    )
    n_ab, n_a, n_b = (
        F.col(f"baskets{suffix}").cast("double") for suffix in ("", "_a", "_b")
    )
    return (
        pairs.withColumn("baskets", F.col("baskets") + shared_large_count)
        .filter(F.col("baskets") >= min_baskets)
        .withColumns(
            {"confidence": n_ab / n_a, "lift": n_ab * total_baskets / (n_a * n_b)}
        )
        .drop("giants_a", "giants_b")
    )


def frequent_baskets(
    baskets: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Return frequent itemsets of any size that meet both ``min_baskets`` and ``min_support``.

    Itemsets grow by one SKU per pass. For each frequent ``prefix`` it contains, a basket is
    projected onto the later SKUs that are frequent extensions of that prefix, so the work shrinks
    with every pass. Unlike FP-growth, this needs no pattern tree to fit in a task's memory.
    """
    sku_sets, total_baskets = _build_sku_sets(baskets)
    threshold = max(min_baskets, math.ceil(total_baskets * min_support))

    projected = sku_sets.withColumn("prefix", F.array().cast("array<string>"))
    levels = []
    while True:
        levels.append(stage(_find_frequent_skus(projected, threshold, "prefix")))
        # A larger itemset requires two frequent extensions of the same prefix.
        if levels[-1].groupBy("prefix").count().filter("count > 1").isEmpty():
            break
        pruned = _prune_infrequent_skus(projected, levels[-1], "prefix")
        projected = _extend_prefixes(_merge_duplicate_sets(pruned, "prefix"))

    itemset = F.array_append("prefix", F.col("sku"))
    return reduce(DataFrame.union, levels).select(
        F.array_join(itemset, "|").alias("skus"),
        F.size(itemset).alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
    )


def _build_sku_sets(baskets: DataFrame) -> tuple[DataFrame, int]:
    """Return the sorted, non-empty sets of validly priced SKUs and their total basket count."""
    skus = F.sort_array(F.array_distinct(F.array_compact(valid_items().sku)))
    has_sku = F.exists(
        "items", lambda item: (item.unit_price > 0) & item.sku.isNotNull()
    )
    sku_sets = _merge_duplicate_sets(
        baskets.filter(has_sku).select(skus.alias("skus"), F.lit(1).alias("weight"))
    )
    return sku_sets, sku_sets.agg(coalesce_zero(F.sum("weight"))).first()[0]


def _merge_duplicate_sets(sku_sets: DataFrame, *group_keys: str) -> DataFrame:
    merged = sku_sets.groupBy(*group_keys, "skus").agg(F.sum("weight").alias("weight"))
    # The IDs only need to be unique. Staging materializes them so they stay stable downstream.
    return stage(merged.withColumn("set_id", F.monotonically_increasing_id()))


def _find_frequent_skus(
    sku_sets: DataFrame, threshold: int, *group_keys: str
) -> DataFrame:
    return (
        sku_sets.withColumn("sku", F.explode("skus"))
        .groupBy(*group_keys, "sku")
        .agg(F.sum("weight").alias("baskets"))
        .filter(F.col("baskets") >= threshold)
    )


def _prune_infrequent_skus(
    sku_sets: DataFrame, frequent_skus: DataFrame, *group_keys: str
) -> DataFrame:
    """Remove infrequent SKUs from each set and drop sets left with fewer than two SKUs."""
    exploded = sku_sets.filter(F.size("skus") > 1).withColumn("sku", F.explode("skus"))
    return (
        skew_aware_join(exploded, frequent_skus, [*group_keys, "sku"], "semi")
        .groupBy("set_id", "weight", *group_keys)
        # The collected list is bounded by the size of the source array.
        .agg(F.sort_array(F.collect_list("sku")).alias("skus"))
        .filter(F.size("skus") > 1)
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Extend the prefix with each SKU in turn, keeping only the SKUs that sort after it.

    Long sets are first split into chunks of ``TILE_SIZE`` positions and repartitioned.
    """
    size = F.size("skus")
    position = F.col("place")
    start = F.col("first")
    chunk_starts = F.sequence(F.lit(1), size - 1, F.lit(TILE_SIZE))
    chunks = projected.withColumn("first", F.explode(chunk_starts))
    long_set_chunks = chunks.filter(size > TILE_SIZE).repartition(
        parallelism(projected.sparkSession)
    )
    positions = F.explode(F.sequence(start, F.least(start + TILE_SIZE, size) - 1))
    extensions = (
        chunks.filter(size <= TILE_SIZE)
        .union(long_set_chunks)
        .withColumn("place", positions)
    )
    return extensions.select(
        "set_id",
        "weight",
        F.array_append("prefix", F.element_at("skus", position)).alias("prefix"),
        F.slice("skus", position + 1, size).alias("skus"),
    )


def _collect_largest_sets(
    sku_sets: DataFrame, size_threshold: int, max_weight: int
) -> dict[int, int]:
    """Return ``{set_id: weight}`` for the largest sets, up to a total weight of ``max_weight``."""
    size = F.size("skus")
    largest_first = (
        sku_sets.filter(size > size_threshold)
        .orderBy(size.desc())
        .select("set_id", "weight")
    )
    rows = largest_first.filter(F.col("weight") <= max_weight).take(max_weight)
    running_totals = accumulate(row.weight for row in rows)
    return dict(
        row
        for row, total in zip(rows, running_totals, strict=True)
        if total <= max_weight
    )


def _count_pairs(
    sku_sets: DataFrame, frequent_skus: DataFrame, tile_size: int
) -> DataFrame:
    """Count SKU pairs with map-side aggregation, so only partial counts are shuffled.

    Long sets are pruned of infrequent SKUs, split into tiles and repartitioned. No row expands
    to more than ``tile_size`` squared pairs.
    """
    is_long = F.size("skus") > tile_size
    short_tiles = sku_sets.filter(~is_long).selectExpr(
        "weight", "skus AS a", "skus AS b"
    )
    long_tiles = _split_into_tiles(
        _prune_infrequent_skus(sku_sets.filter(is_long), frequent_skus), tile_size
    )
    return (
        short_tiles.union(long_tiles)
        .withColumn("sku_a", F.explode("a"))
        .withColumn("sku_b", F.explode("b"))
        .filter("sku_a < sku_b")
        .groupBy("sku_a", "sku_b")
        .agg(F.sum("weight").alias("baskets"))
    )


def _split_into_tiles(sku_sets: DataFrame, tile_size: int) -> DataFrame:
    """Split each set into slice pairs (a, b) that together cover every SKU pair exactly once."""
    size, step = F.size("skus"), F.lit(tile_size)
    slices = F.slice("skus", "row", step).alias("a"), F.slice(
        "skus", "column", step
    ).alias("b")
    return (
        sku_sets.withColumn("row", F.explode(F.sequence(F.lit(1), size, step)))
        .withColumn("column", F.explode(F.sequence("row", size, step)))
        .select("weight", *slices)
        .repartition(parallelism(sku_sets.sparkSession))
    )
