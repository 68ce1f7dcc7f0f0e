"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from knockwatch.llm import queries, simhash
from knockwatch.llm.bit_slices import find_component_roots
from tests import by_hand
from tests.llm.support import (
    make_documents,
    ascii_lower,
    edge_case_texts,
    generate_text,
    words_of,
)
from tests.support import to_multiset


def compute_fingerprint(text) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_fingerprints(fingerprints, radius) -> list[set]:
    indices = range(len(fingerprints))
    edges = [
        (a, b)
        for a, b in combinations(indices, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return by_hand.find_components(indices, edges)


def compute_expected_rows(rows, radius=4) -> list[tuple]:
    fingerprints = [compute_fingerprint(text) for _, text in rows]
    return [
        (
            rows[i][0],
            fingerprints[i],
            min({rows[j][0] for j in group} - {None}, default=None),
        )
        for group in cluster_fingerprints(fingerprints, radius)
        for i in group
    ]


def collect_unsigned_rows(groups) -> list[tuple]:
    return [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in groups.collect()
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_components_match_brute_force_at_hamming_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    while len(fingerprints) < 300:
        flipped_bits = rng.sample(range(64), radius + rng.randint(0, 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    sizes = [1, 63, 1, 130, 105]
    roots = find_component_roots(
        np.array(fingerprints, np.uint64), np.repeat(range(5), sizes), radius
    )
    for start, size in zip(np.cumsum([0, *sizes]), sizes):
        for group in cluster_fingerprints(fingerprints[start : start + size], radius):
            assert {roots[start + i] for i in group} == {start + min(group)}


@pytest.mark.parametrize("count", [10, 10**8, 10**12])
def test_four_bit_flips_leave_at_least_one_key_unchanged(count):
    masks = simhash._key_masks(count, 4, simhash.TILE_ROWS)
    rng = random.Random(1)
    for _ in range(2_000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flip_mask for mask in masks)


def test_query_matches_brute_force(spark, larger_dir, sample_texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in compute_expected_rows(
            list(sample_texts.items())
        )
    ]
    assert to_multiset(queries.simhash_groups(spark, larger_dir)) == to_multiset(
        expected
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_edge_case_rows_and_near_duplicate_chain_with_small_tiles(spark):
    words = generate_text("chain", 700).split()
    rows = edge_case_texts() + [
        (100 + step, " ".join(words[step * 3 : step * 3 + 400])) for step in range(90)
    ]
    result = simhash.near_duplicate_groups(
        make_documents(spark, rows, clashing=True), tile_rows=4
    )
    assert to_multiset(collect_unsigned_rows(result)) == to_multiset(
        compute_expected_rows(rows)
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        *edge_case_texts(),
        (None, generate_text("nameless", 50)),
        (None, generate_text("nameless", 50)),
    ]
    docs = make_documents(spark, rows, clashing=True)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    groups = cluster_fingerprints([compute_fingerprint(text) for _, text in rows], 4)
    expected_ids = [
        (min({rows[i][0] for i in group} - {None}, default=None),) for group in groups
    ]
    table = deduplicated_df.toArrow()
    assert deduplicated_df.columns == docs.columns and to_multiset(
        table
    ) <= to_multiset(docs)
    assert to_multiset(table.select(["doc_id"])) == to_multiset(expected_ids)


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).collect() == []
