"""Tests comparing SimHash grouping and Hamming distance search with brute-force results."""

from itertools import combinations, product
from random import Random

import numpy as np
import pytest
import xxhash

from chainloom.llm import hamming
from chainloom.llm.queries import near_duplicate_groups
from chainloom.llm.simhash import find_near_duplicates
from chainloom.operators.scratch import Saved
from tests.llm.corpus import documents, mixed_documents, documents_with_invalid_ids
from tests.rows import values


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def test_groups_match_brute_force(spark, corpus, as_if_large):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in mixed_documents()
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
    assert any(
        len({fingerprints[member] for member in group}) > 3 for group in groups.values()
    )
    expected = [
        (i, f"{fingerprints[i]:016x}", min(groups[i]), i == min(groups[i]))
        for i in sorted(fingerprints)
    ]
    actual = near_duplicate_groups(spark, corpus)
    assert values(actual, "doc_id", "fingerprint", "component_id", "kept") == expected


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_finds_all_pairs_in_skewed_buckets(spark, distance):
    rng = Random(distance)
    fingerprints = {rng.getrandbits(64) for _ in range(100)}
    for value in list(fingerprints) * 3:
        fingerprints.add(
            value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        )
    # Add a dense cluster that varies in only 13 bits, forcing it to use wider bit partitions.
    fingerprints |= {0xF00D << 48 | rng.getrandbits(13) << 20 for _ in range(1500)}
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    distances = np.bitwise_count((signed[:, None] ^ signed).view(np.uint64))
    src_idx, dst_idx = np.nonzero((distances <= distance) & (signed[:, None] > signed))
    table = Saved(
        spark.createDataFrame([(v,) for v in signed.tolist()], "fingerprint bigint")
    )
    actual = values(hamming.find_close_pairs(table, distance).distinct(), "src", "dst")
    assert actual == sorted(zip(signed[src_idx].tolist(), signed[dst_idx].tolist()))


def test_threshold_allocation_covers_distance_at_minimum_cost():
    costs = np.random.default_rng(0).random((3, 4, 50))
    min_costs, thresholds = hamming.allocate_thresholds(list(costs), distance=2)
    valid_allocations = [
        units for units in product(range(4), repeat=3) if sum(units) == 3
    ]
    assert min_costs == pytest.approx(
        np.min([costs[range(3), units].sum(0) for units in valid_allocations], 0)
    )
    assert ((thresholds + 1).sum(axis=0) == 3).all()
    assert min_costs == pytest.approx(
        np.take_along_axis(costs, thresholds[:, None] + 1, 1).sum((0, 1))
    )


def test_correlated_bits_are_grouped_together(spark):
    alternating_bits = 0x5555555555555555
    rows = [(0,), (alternating_bits,), (~alternating_bits,), (-1,)]
    correlations = hamming.bit_correlations(
        Saved(spark.createDataFrame(rows, "fingerprint long"))
    )
    bit_groups = sorted(map(sorted, hamming.group_bits(correlations, 2)))
    assert bit_groups == [list(range(0, 64, 2)), list(range(1, 64, 2))]


def test_handles_duplicate_rows_and_null_ids(spark):
    groups = find_near_duplicates(documents(spark, documents_with_invalid_ids()))
    expected = (
        [(None, None, True)] * 2
        + [(None, 1, False)]
        + [(1, 1, True)] * 3
        + [(2, 1, False)]
    )
    assert values(groups, "doc_id", "component_id", "kept") == expected
