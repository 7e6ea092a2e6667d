"""Test SimHash against a reference implementation and grouping against an all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given, settings

from tests.helpers import row_multiset, final_plan, make_df
from tests.llm.samples import (
    text_strategy,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)


def signed(value):
    return value - (value >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    majority_bits = (
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    )
    return signed(sum(is_set << bit for bit, is_set in enumerate(majority_bits)))


def components_from_edges(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def reference_components(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return components_from_edges(
        fingerprints,
        (pair for pair in pairs if hamming_distance(*pair) <= max_distance),
    )


@settings(max_examples=200)
@given(text_strategy)
def test_simhash_matches_reference(text):
    assert compute_simhash(text.encode(), 3) == reference_simhash(text)


@pytest.mark.parametrize(
    ("reach", "crowd"), [(0, 4), (1, 4), (2, 0), (2, 3), (2, 999), (3, 3)]
)
def test_connected_components_match_brute_force(spark, reach, crowd):
    rng = random.Random(reach)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(300):
        bit_positions = rng.choice([range(64), range(32), range(28, 36)])
        flip_mask = sum(
            1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 4))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = set(map(signed, fingerprints))

    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = build_fingerprint_edges(fingerprints_df, reach, crowd).collect()
    assert all(hamming_distance(a, b) <= reach for a, b in edges)
    assert components_from_edges(fingerprints, edges) == reference_components(
        fingerprints, reach
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    fingerprints = [
        sum(1 << bit for bit in bits) for bits in combinations(range(32), 3)
    ]
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = build_fingerprint_edges(fingerprints_df, 2).collect()
    assert len(set(components_from_edges(fingerprints, edges).values())) == 1
    assert len(edges) < 65 * len(fingerprints)


def test_groups_and_deduplicates_edge_cases_and_near_duplicates(spark):
    original = generate_text("original", 1500)
    rows = [*edge_case_rows(), *((100 + n, f"{original} ending{n}") for n in range(6))]
    rows += [(200, original.upper().replace(" ", "\n")), (None, original)]
    fingerprints = {text: reference_simhash(text) for _, text in rows}
    groups = reference_components(set(fingerprints.values()), 2)

    def min_id_in_group(text):
        ids = (
            n
            for n, other in rows
            if n is not None and fingerprints[other] in groups[fingerprints[text]]
        )
        return min(ids, default=None)

    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [(n, fingerprints[text], min_id_in_group(text)) for n, text in rows]
    assert row_multiset(find_near_duplicate_groups(docs_df)) == row_multiset(expected)
    assert min_id_in_group(original) == 100

    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert row_multiset(
        [groups[fingerprints[row.text]]] for row in deduped_rows
    ) == row_multiset(zip(set(groups.values())))
    assert all(row.doc_id == min_id_in_group(row.text) for row in deduped_rows)
    assert row_multiset(deduped_rows) <= row_multiset(docs_df)


def test_deduplication_shuffles_text_once(spark, data_root, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    plan_above_scan, _, _ = final_plan(drop_near_duplicates(docs_df)).partition(
        "FileScan"
    )
    assert plan_above_scan.count("Exchange ") == 1


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
