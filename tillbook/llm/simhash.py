"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

When two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment
differs by at most one bit. They therefore share a *signature*: that segment with one wildcard bit.
Using fewer segments than the usual k + 1 makes each longer, so random collisions are far rarer.

Fingerprints are deduplicated before the search, so exact duplicates add no cost. Signatures that
are still *hot*, as in a large cluster of near duplicates, are not expanded into pairs. Their
fingerprints are instead connected through variants of the full fingerprint, which is equally exact
and takes linear work.
"""

from collections.abc import Iterable
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.llm.frames import document_key, unique_column_name, sanitized_text
from tillbook.operators.components import connected_components
from tillbook.operators.joins import skew_aware_join
from tillbook.storage.scratch import stage

BITS = 64
SEED = 42
MAX_DISTANCE = 4

_SHINGLES_PER_BATCH = 2**15


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed integer, or 0 if it has no words.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")

    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (``doc_id``, ``fingerprint``, ``component_id``) for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and empty texts have fingerprint 0 and are
    matched as usual. Duplicate rows are preserved. Rows with a null id are matched too, but
    ``component_id`` is null only if every id in the component is null. Long texts are not
    truncated. Other columns are dropped, and empty input returns no rows.
    """
    fingerprints_df, groups_df = _group_fingerprints(docs, shingle_words, max_distance)
    return skew_aware_join(fingerprints_df, groups_df, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The retained row has the group's smallest ``doc_id``, or a null id if all its ids are null.
    """
    _, groups_df = _group_fingerprints(docs, shingle_words, max_distance)
    join_key = unique_column_name(docs, "_key")
    canonical_df = groups_df.select(F.col("first").alias(join_key)).distinct()
    # Matching the key types exactly lets the deduplication and join share one shuffle of the texts.
    keyed_df = docs.withColumn(
        join_key, document_key().cast(canonical_df.schema[join_key].dataType)
    )
    return (
        keyed_df.dropDuplicates([join_key]).join(canonical_df, join_key).drop(join_key)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 32
) -> DataFrame:
    """Build edges (``a``, ``b``) that connect all ``fingerprint`` pairs within ``max_distance``.

    A pair may be connected transitively. Each edge joins distinct values within ``max_distance``
    bits and may appear more than once. A segment value is hot if more than ``max_bucket_size``
    fingerprints share it, so a fingerprint is compared with at most twice that many others per
    signature. The components do not depend on ``max_bucket_size``. ``fingerprints`` is read several
    times.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The bit distance must be from 0 to {MAX_DISTANCE}")
    segment_bits = [
        set(bits.tolist())
        for bits in np.array_split(range(BITS), max_distance // 2 + 1)
    ]
    fingerprint = F.col("fingerprint")
    segment_id = F.col("cut")
    segments_df = fingerprints.select(
        fingerprint, F.explode(F.lit(list(range(len(segment_bits))))).alias("cut")
    )
    variant_masks = F.array(
        *(_bit_masks(bits - {wildcard} for wildcard in bits) for bits in segment_bits)
    )
    segment_mask = _bit_masks(segment_bits)[segment_id]

    def explode_signatures(df: DataFrame) -> DataFrame:
        masks_df = df.select(
            fingerprint,
            segment_id,
            F.posexplode(variant_masks[segment_id]).alias("wildcard", "mask"),
        )
        return masks_df.withColumn(
            "signature", fingerprint.bitwiseAND(F.col("mask"))
        ).drop("mask")

    join_keys = ["cut", "wildcard", "signature"]
    buckets_df = segments_df.groupBy(
        segment_id, fingerprint.bitwiseAND(segment_mask).alias("fingerprint")
    ).count()
    hot_keys_df = stage(
        explode_signatures(buckets_df.filter(F.col("count") > max_bucket_size))
        .select(*join_keys)
        .distinct()
    )
    sparse_df = skew_aware_join(
        explode_signatures(segments_df), hot_keys_df, join_keys, "anti"
    )
    dense_df = skew_aware_join(
        explode_signatures(segments_df), hot_keys_df, join_keys, "semi"
    )

    # Identical segments match on every wildcard, so emit the pair only for the first one.
    is_first_match = (F.expr("a ^ b").bitwiseAND(segment_mask) != 0) | (
        F.col("wildcard") == 0
    )
    verified_df = (
        sparse_df.withColumnRenamed("fingerprint", "a")
        .join(sparse_df.withColumnRenamed("fingerprint", "b").hint("merge"), join_keys)
        .filter(
            F.expr(f"a < b AND bit_count(a ^ b) <= {max_distance}") & is_first_match
        )
        .select("a", "b")
    )
    return verified_df.union(
        _build_midpoint_edges(
            stage(dense_df.select(fingerprint).distinct()), max_distance
        )
    )


def _build_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints to one hub fingerprint per shared midpoint in Hamming space.

    Any fingerprint within half of ``max_distance`` of a midpoint is within ``max_distance`` of its
    hub, so one edge to the hub replaces the pairwise edges to all others at that midpoint.
    """

    def explode_neighbors(radius: int) -> DataFrame:
        bit_flips = [
            bits for n in range(radius + 1) for bits in combinations(range(BITS), n)
        ]
        masks_df = fingerprints.select(
            F.col("fingerprint").alias("b"), F.explode(_bit_masks(bit_flips))
        )
        return masks_df.selectExpr("b", "b ^ col AS point")

    hubs_df = (
        explode_neighbors(max_distance // 2).groupBy("point").agg(F.min("b").alias("a"))
    )
    neighbors_df = explode_neighbors(max_distance - max_distance // 2)
    return (
        neighbors_df.join(hubs_df.hint("merge"), "point")
        .filter("a <> b")
        .select("a", "b")
    )


def _bit_masks(bit_sets: Iterable[Iterable[int]]) -> Column:
    """Build a constant array with one 64-bit mask for each set of bit positions."""
    masks = np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)
    return F.from_json(F.lit(str(masks.view(np.int64).tolist())), "array<long>")


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return (``key``, ``fingerprint``) per row, and the canonical key (``first``) per fingerprint."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint = simhash_udf(sanitized_text().cast("binary")).alias("fingerprint")
    fingerprints_df = stage(docs.select(document_key().alias("key"), fingerprint))
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )

    components_df = connected_components(
        build_fingerprint_edges(distinct_df, max_distance)
    )
    members_df = stage(
        components_df.withColumnRenamed("node", "fingerprint").join(
            distinct_df, "fingerprint"
        )
    )
    canonical_df = members_df.groupBy("component").agg(F.min("own").alias("leader"))
    mapping_df = skew_aware_join(members_df, canonical_df, ["component"]).select(
        "fingerprint", "leader"
    )
    canonical_key = F.coalesce("leader", "own")["key"].alias("first")
    return fingerprints_df, distinct_df.join(mapping_df, "fingerprint", "left").select(
        "fingerprint", canonical_key
    )
