"""Exact top-k inner product search by three-phase uniform threshold (TPUT; Cao and Wang, 2004).

The dimensions are split into m slices. For a query, each slice yields a *list* of partial scores,
and a row's score is its sum over the lists. Each task scores one block of queries against one block
of rows in one slice, and emits only the few entries that can affect the result:

1. Compute full scores for the top entries (the *head*) of each list. The k-th best is a safe cutoff.
   (Partial scores can be negative, so partial sums alone would not be a lower bound.)
2. Scan each list for entries of at least cutoff / m. A row returned by no list cannot reach the
   cutoff. Rows returned by all lists have exact scores, which are used to raise it.
3. Compute full scores for the remaining candidates whose upper bound still reaches the cutoff.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import top_n_per_group
from tillbook.storage.scratch import stage

_SCORES_AT_ONCE = 2**20
_PAIR = ["query", "row", "vec_id"]

_CandidateSelector = Callable[[np.ndarray, pa.Table, pa.Table], np.ndarray]


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to floor(``scale`` * x); return null if any is null, infinite or NaN."""
    all_finite = F.forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    *,
    lists: int = 2,
    head_factor: int = 8,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` rows per query as (``query_id``, ``rank``, ``vec_id``, ``score``).

    Both inputs are (``vec_id``, ``vector``) with integer components, and neither is collected or
    broadcast in full. Ties go to the smaller ``vec_id``, and a query never matches its own id. The
    head of a list has ``head_factor`` * (``k`` + 1) entries; a longer head gives a tighter cutoff.
    The three tuning parameters do not affect the result.

    Rows with a null id, vector or component are ignored, and duplicate rows count once. Distinct
    vectors that share an id are separate rows or queries. Shorter or empty vectors are zero-padded.
    Scores must fit in 64 bits. Other columns are dropped. A query matches all rows if there are
    fewer than ``k``, and the result is empty if either input is empty.
    """
    if min(k, lists, head_factor, block_rows) < 1:
        raise ValueError("k and the tuning parameters must be positive")
    queries = _assign_row_ids(
        _filter_valid_vectors(queries), "query"
    ).withColumnRenamed("vec_id", "query_id")
    # Among identical vectors, only the k smallest ids other than the query's own can be returned.
    id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    eligible_df = (
        _filter_valid_vectors(rows)
        .withColumn("place", id_rank)
        .filter(F.col("place") <= k + 1)
    )
    rows = _assign_row_ids(eligible_df.drop("place"), "row")
    scan = _make_list_scanner(queries, rows, lists, block_rows)

    def score_pairs(pairs: DataFrame) -> DataFrame:
        query_vectors_df = queries.select("query", F.col("vector").alias("asked"))
        products = F.zip_with(
            "vector", "asked", lambda x, y: F.coalesce(x * y, F.lit(0))
        )
        score = F.aggregate(products, F.lit(0).cast("long"), lambda acc, x: acc + x)
        vectors_df = pairs.join(rows.drop("vec_id"), "row").join(
            query_vectors_df, "query"
        )
        return vectors_df.select(*_PAIR, score.alias("score"))

    head_size = head_factor * (k + 1)
    heads_df = top_n_per_group(
        scan(queries, _head_selector(head_size)),
        ["query", "list"],
        _ranking_order(),
        head_size,
    )
    initial_top_k_df = stage(
        _top_k_per_query(score_pairs(heads_df.select(*_PAIR).distinct()), k).drop(
            "rank"
        )
    )

    entries_df = scan(
        queries.join(_cutoffs(initial_top_k_df), "query"), _threshold_selector(lists)
    )
    partial_sums_df = entries_df.groupBy(*_PAIR).agg(
        F.sum("score").alias("score"), F.count("*").alias("seen")
    )
    candidates_df = stage(partial_sums_df)
    fully_scored_df = candidates_df.filter(F.col("seen") == lists).drop("seen")
    refined_top_k_df = stage(
        _top_k_per_query(initial_top_k_df.unionByName(fully_scored_df), k).drop("rank")
    )

    # A partial score that a list did not return is at most cutoff / m. The bound is scaled by m.
    initial_cutoffs_df = _cutoffs(initial_top_k_df).select(
        "query", F.col("cutoff").alias("first_cutoff")
    )
    decimal_cols = {
        name: F.col(name).cast("decimal(24)")
        for name in ("score", "cutoff", "first_cutoff")
    }
    upper_bound = (
        lists * decimal_cols["score"]
        + (lists - F.col("seen")) * decimal_cols["first_cutoff"]
    )
    remaining_pairs_df = (
        candidates_df.filter(F.col("seen") < lists)
        .join(_cutoffs(refined_top_k_df).join(initial_cutoffs_df, "query"), "query")
        .filter(upper_bound >= lists * decimal_cols["cutoff"])
        .select(*_PAIR)
    )
    top_k_df = _top_k_per_query(
        refined_top_k_df.unionByName(score_pairs(remaining_pairs_df)), k
    )
    result_df = top_k_df.join(queries.select("query", "query_id"), "query")
    return result_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.dropna().filter(F.forall("vector", lambda x: x.isNotNull()))


def _assign_row_ids(vectors: DataFrame, name: str) -> DataFrame:
    """Deduplicate rows and add a unique id column, staged so the ids are stable across reads."""
    return stage(vectors.distinct().withColumn(name, F.monotonically_increasing_id()))


def _ranking_order() -> list[Column]:
    return [F.desc("score"), F.asc("vec_id")]


def _top_k_per_query(scored_pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(scored_pairs.distinct(), ["query"], _ranking_order(), k)


def _cutoffs(top_k: DataFrame) -> DataFrame:
    """Return the score and id of the lowest-ranked row in each query's current top k."""
    last_row = F.max(F.struct(F.bitwise_not("score"), "vec_id", "score"))
    return top_k.groupBy("query").agg(
        last_row["score"].alias("cutoff"), last_row["vec_id"].alias("last_id")
    )


def _head_selector(head_size: int) -> _CandidateSelector:
    def select_candidates(
        scores: np.ndarray, queries: pa.Table, rows: pa.Table
    ) -> np.ndarray:
        n_skipped = max(rows.num_rows - head_size, 0)
        cutoffs = np.partition(scores, n_skipped)[:, [n_skipped]]
        # Rows are sorted by id, so taking the first tied rows matches the tie-breaking order.
        is_tied = scores == cutoffs
        return (scores > cutoffs) | (
            is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= head_size)
        )

    return select_candidates


def _threshold_selector(lists: int) -> _CandidateSelector:
    def select_candidates(
        scores: np.ndarray, queries: pa.Table, rows: pa.Table
    ) -> np.ndarray:
        # A row that would lose the tie-break must exceed the cutoff, so large ties add no candidates.
        loses_tie = rows["vec_id"].to_numpy() > queries["last_id"].to_numpy()[:, None]
        cutoffs = queries["cutoff"].to_numpy()[:, None]
        return scores > np.where(loses_tie, cutoffs // lists, (cutoffs - 1) // lists)

    return select_candidates


def _make_list_scanner(
    queries: DataFrame, rows: DataFrame, lists: int, block_rows: int
) -> Callable[[DataFrame, _CandidateSelector], DataFrame]:
    """Build a function that scans every list for the given queries and returns selected entries."""
    n_rows, max_dims = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    slice_width = math.ceil((max_dims or 1) / lists)
    row_counts = {"query": queries.count(), "row": n_rows}
    block_counts = {
        side: max(1, math.ceil(count / block_rows))
        for side, count in row_counts.items()
    }
    tile_keys = ["list", "query_block", "row_block"]

    def assign_tiles(vectors: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            vectors.withColumn(
                "list", F.explode(F.sequence(F.lit(0), F.lit(lists - 1)))
            )
            .withColumn(
                "vector",
                F.slice("vector", F.col("list") * slice_width + 1, slice_width),
            )
            .withColumn(
                f"{side}_block", F.pmod(F.hash(side), F.lit(block_counts[side]))
            )
            .withColumn(
                f"{other_side}_block",
                F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_side] - 1))),
            )
        )

    def scan(query_vectors: DataFrame, selector: _CandidateSelector) -> DataFrame:
        def scan_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
            schema = pa.schema(
                [(name, pa.int64()) for name in (*_PAIR, "list", "score")]
            )
            return pa.Table.from_batches(
                _entries(query_block, row_block, selector), schema
            )

        return (
            assign_tiles(query_vectors, "query", "row")
            .groupBy(*tile_keys)
            .cogroup(assign_tiles(rows, "row", "query").groupBy(*tile_keys))
            .applyInArrow(
                scan_tile, "query long, row long, vec_id long, list long, score long"
            )
        )

    return scan


def _entries(
    queries: pa.Table, rows: pa.Table, selector: _CandidateSelector
) -> Iterator[pa.RecordBatch]:
    if not (queries.num_rows and rows.num_rows):
        return
    rows = rows.sort_by("vec_id")
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, rows)
    )
    query_matrix, row_matrix = _to_matrix(queries["vector"], width), _to_matrix(
        rows["vector"], width
    )
    # Floating-point arithmetic is much faster, and exact as long as no sum can exceed 2**53.
    max_product = math.prod(
        np.abs(matrix.astype(float)).max(initial=0)
        for matrix in (query_matrix, row_matrix)
    )
    dtype = float if width * max_product < 2**53 else object
    query_matrix, row_matrix = query_matrix.astype(dtype), row_matrix.astype(dtype).T

    batch_size = max(1, _SCORES_AT_ONCE // rows.num_rows)
    for start in range(0, queries.num_rows, batch_size):
        query_batch = queries.slice(start, batch_size)
        scores = (query_matrix[start : start + batch_size] @ row_matrix).astype(
            np.int64
        )
        not_self_match = (
            rows["vec_id"].to_numpy() != query_batch["query_id"].to_numpy()[:, None]
        )
        query_idx, row_idx = np.nonzero(
            selector(scores, query_batch, rows) & not_self_match
        )
        yield pa.record_batch(
            {
                "query": query_batch["query"].to_numpy()[query_idx],
                "row": rows["row"].to_numpy()[row_idx],
                "vec_id": rows["vec_id"].to_numpy()[row_idx],
                "list": query_batch["list"].to_numpy()[query_idx].astype(np.int64),
                "score": scores[query_idx, row_idx],
            }
        )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix
