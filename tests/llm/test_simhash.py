"""Tests for SimHash clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from curbline.llm import queries
from curbline.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_data_dir, create_df, get_physical_plan

UINT64_MASK = (1 << 64) - 1


def to_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42) for n in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(fingerprints, radius=3):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= radius]
    return find_connected_components(fingerprints, edges)


def expected_rows(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = brute_force_clusters([bits for _, bits in fingerprints])
    for doc_id, bits in fingerprints:
        ids = [
            other_id
            for other_id, other_bits in fingerprints
            if other_bits in clusters[bits] and other_id is not None
        ]
        yield doc_id, bits, min(ids, default=None)


@pytest.fixture(scope="module")
def odd_rows():
    long_text = generate_text(1, 3000)
    return [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (3, long_text),
        (-4, long_text.upper().replace(" ", "\n")),
        (5, long_text + " tail"),
        (None, long_text),
        (None, generate_text(2, 30)),
        (None, generate_text(2, 30)),
        (6, generate_text(3, 30)),
        (6, generate_text(3, 30)),
        (6, generate_text(4, 30)),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_differences_within_hamming_radius(radius):
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for positions in combinations(range(64), radius):
        diff_bits = sum(1 << position for position in positions)
        assert any(not mask & diff_bits for mask in masks)


def test_refined_masks_cover_remaining_bits_and_strictly_extend_parent():
    parent_mask = covering_masks(3)[0]
    remaining_bits = [
        1 << position for position in range(64) if not parent_mask >> position & 1
    ]
    refined_masks = covering_masks(3, parent_mask)
    assert all(mask & parent_mask == parent_mask != mask for mask in refined_masks)
    assert all(
        any(not mask & sum(bits) for mask in refined_masks)
        for bits in combinations(remaining_bits, 3)
    )
    assert -16 not in covering_masks(3, -16)


@pytest.mark.parametrize("bucket_limit", [16, 1024])
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, bucket_limit
):
    rng, fingerprints = random.Random(5), []
    for n_variable_bits, n_members in [(14, 250), (64, 150), *[(64, 3)] * 50]:
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), n_variable_bits
        )
        flips = (rng.sample(variable_bits, rng.randint(0, 6)) for _ in range(n_members))
        fingerprints += [
            to_int64(centre ^ sum(1 << position for position in positions))
            for positions in flips
        ]
    df = create_df(spark, "fingerprint bigint", zip(fingerprints))
    edges = build_fingerprint_edges(df, 3, bucket_limit).collect()
    assert find_connected_components(fingerprints, edges) == brute_force_clusters(
        fingerprints
    )


def test_groups_match_brute_force_on_edge_cases(spark, odd_rows):
    docs = with_conflicting_columns(
        documents(spark, odd_rows), "fingerprint", "component", "node"
    )
    expected = [
        (doc_id, to_int64(bits), group_id)
        for doc_id, bits, group_id in expected_rows(odd_rows)
    ]
    assert_rows_equal(near_duplicate_groups(docs), expected)


def test_deduplication_keeps_one_full_row_per_group(spark, odd_rows):
    docs = with_conflicting_columns(
        documents(spark, odd_rows), "fingerprint", "component"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id"), zip([10, 13, 14, 15, 16, -4, None, 6, 6])
    )


def test_deduplication_skips_window_ranking_when_ids_are_unique(spark):
    deduplicated = drop_near_duplicates(
        documents(spark, [(n, generate_text(n % 5, 30)) for n in range(20)])
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [*range(5)]
    assert (
        "Window"
        not in get_physical_plan(deduplicated).partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(documents(spark, [])).isEmpty()


def test_simhash_groups_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    rows = queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{bits:016x}", group_id)
        for doc_id, bits, group_id in expected_rows(rows)
    ]
    assert_rows_equal(queries.simhash_groups(spark, data_dir), expected)
