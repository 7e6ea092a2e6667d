"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration merges every node into its lowest-ranked neighbour under a new random ranking. The
graph shrinks by a constant factor each time, so even long chains converge in O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_aware_join
from tillbook.storage.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (node, component) row per node of the undirected edges (``a``, ``b``).

    Each component is labelled with the ID of an arbitrary member node. Self-loops are ignored.
    """
    remaining_edges = stage(_normalise_edges(edges))
    contractions: list[DataFrame] = []
    while not remaining_edges.isEmpty():
        mapping = stage(_min_neighbour_labels(remaining_edges, seed=len(contractions)))
        remaining_edges = stage(
            _normalise_edges(
                _relabel(_relabel(remaining_edges, "a", mapping), "b", mapping)
            )
        )
        contractions.append(mapping)

    if not contractions:
        return remaining_edges.toDF("node", "component")
    labels = contractions.pop()
    for mapping in reversed(contractions):
        labels = _relabel(mapping, "component", labels)
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter("a <> b").select(*endpoints).distinct()


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"), F.col(endpoint).alias("id")
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest").id.alias("component"))
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = skew_aware_join(rows, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
