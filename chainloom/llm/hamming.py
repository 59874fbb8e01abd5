"""Hamming-distance self-join of 64-bit fingerprints, using the general pigeonhole principle.

See Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Partition the bits into parts and
assign each part a threshold, where -1 skips it. If the sum of `threshold + 1` over all parts equals
`distance + 1`, two fingerprints within the distance are within the threshold in at least one part.
Any such allocation finds every pair, so each fingerprint uses its lowest-cost allocation.

Fingerprints are indexed under several bit partitionings, from many narrow parts to a single part.
Wider parts need more probes but return fewer false positives. This avoids all-pairs comparison in
hot buckets: their members probe wider parts, whose cost is independent of the hot bucket's size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.counting import sum_partition_counts
from chainloom.llm.tasks import Batches, map_columns
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import skew_aware_join

BITS = 64
# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 20
# Bit partitionings and thresholds that need more probes than this are skipped.
MAX_PROBES = 50_000
# Number of largest buckets tracked with exact sizes. The rest are estimated by their average.
LISTED_BUCKETS = 2**16
# Maximum number of probes held in memory at once.
PROBE_BATCH_SIZE = 2**18


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _mask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _probe_count(width: int, threshold: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(threshold + 1))


def bit_correlations(fingerprints: Saved) -> np.ndarray:
    """Compute the absolute pairwise correlation between bit positions over all rows."""

    def count_cooccurrences(batches: Batches) -> np.ndarray:
        cooccurrences = np.zeros((BITS, BITS))
        for batch in batches:
            bits = bit_matrix(batch["fingerprint"].to_numpy()).astype(float)
            cooccurrences += bits.T @ bits
        return cooccurrences.astype(np.int64).ravel()

    counts = sum_partition_counts(
        fingerprints.rows.select("fingerprint"), count_cooccurrences, BITS**2
    )
    joint_probs = counts.reshape(BITS, BITS) / max(fingerprints.count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-9
    return np.abs(covariance / np.outer(stddev, stddev))


def group_bits(correlations: np.ndarray, num_parts: int) -> list[list[int]]:
    """Split the bits evenly into parts, greedily adding the bit most correlated with each part."""
    unassigned, groups = list(range(BITS)), []
    for parts_left in range(num_parts, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // parts_left):
            scores = correlations[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(scores.argmax()))
        groups.append(group)
    return groups


def allocate_thresholds(
    costs: list[np.ndarray], distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's minimum total cost and per-part thresholds by dynamic programming.

    `costs[part][threshold + 1, query]` is the cost of a threshold. Each threshold consumes
    `threshold + 1` units, and the full budget of `distance + 1` units must be used.
    """
    queries = np.arange(costs[0].shape[1])
    min_costs = np.full((distance + 2, len(queries)), np.inf)
    min_costs[0] = 0
    choices = []
    for part_costs in costs:
        options = np.full((len(part_costs), *min_costs.shape), np.inf)
        for units, threshold_cost in enumerate(part_costs):
            options[units, units:] = (
                min_costs[: len(min_costs) - units] + threshold_cost
            )
        choices.append(options.argmin(axis=0))
        min_costs = options.min(axis=0)
    units_left = np.full(len(queries), distance + 1)
    thresholds = []
    for choice in reversed(choices):
        thresholds.append(choice[units_left, queries] - 1)
        units_left -= thresholds[-1] + 1
    return min_costs[-1], np.array(thresholds[::-1])


@dataclass(frozen=True)
class _Part:
    """A group of bits and its bucket size statistics."""

    mask: int
    # For each threshold, all XOR masks that flip at most that many of the part's bits.
    flips: list[np.ndarray]
    listed_keys: np.ndarray
    listed_sizes: np.ndarray
    # Expected number of other fingerprints a probe matches in a bucket not in `listed_keys`.
    usual_size: float

    def probes(
        self, queries: np.ndarray, threshold: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield batches of (query slice, bucket keys), with one row of keys per query."""
        flips = self.flips[threshold]
        step = max(1, PROBE_BATCH_SIZE // len(flips))
        for rows in (
            slice(start, start + step) for start in range(0, len(queries), step)
        ):
            yield rows, (queries[rows] & self.mask)[:, None] ^ flips

    def costs(self, queries: np.ndarray) -> np.ndarray:
        """Estimate the probe and verification cost per threshold (starting at -1) and query."""
        costs = np.zeros((len(self.flips) + 1, len(queries)))
        for threshold, cost in enumerate(costs[1:]):
            cost += len(self.flips[threshold]) * (PROBE_COST + self.usual_size)
            for rows, keys in (
                self.probes(queries, threshold) if self.listed_keys.size else ()
            ):
                idx = self.listed_keys.searchsorted(keys) % len(self.listed_keys)
                cost[rows] += (
                    self.listed_sizes[idx] * (self.listed_keys[idx] == keys)
                ).sum(1)
        return costs


def _compute_bucket_stats(
    partitionings: list[list[list[int]]],
    index: Saved,
    num_fingerprints: int,
    distance: int,
) -> list[list[_Part]]:
    """Compute bucket size statistics for every part of every bit partitioning."""
    bucket_counts = Saved(index.rows.groupBy("mask", "key").count().where("count > 1"))
    hot_buckets_df = bucket_counts.rows.where(F.col("count") > PROBE_COST).orderBy(
        F.desc("count"), "mask", "key"
    )
    top_buckets = hot_buckets_df.limit(LISTED_BUCKETS).toArrow().sort_by("key")
    masks, keys, sizes = (column.to_numpy() for column in top_buckets.columns)
    collisions = F.sum(F.col("count") * (F.col("count") - 1.0))
    collisions_by_mask = dict(
        bucket_counts.rows.groupBy("mask").agg(collisions).collect()
    )
    bucket_counts.discard()

    def build_part(bits: list[int], num_parts: int) -> _Part:
        # A threshold one above the even split is enough to skip any part with a hot bucket.
        thresholds = range(min(distance, distance // num_parts + 1) + 1)
        flips = [
            np.array(
                [
                    _mask(subset)
                    for n in range(threshold + 1)
                    for subset in combinations(bits, n)
                ]
            )
            for threshold in thresholds
            if _probe_count(len(bits), threshold) <= MAX_PROBES
        ]
        in_part = masks == _mask(bits)
        unlisted_collisions = (
            collisions_by_mask.get(_mask(bits), 0)
            - (sizes[in_part] * (sizes[in_part] - 1.0)).sum()
        )
        return _Part(
            _mask(bits),
            flips,
            keys[in_part],
            sizes[in_part],
            unlisted_collisions / max(num_fingerprints, 1),
        )

    return [
        [build_part(bits, len(partitioning)) for bits in partitioning]
        for partitioning in partitionings
    ]


def find_close_pairs(fingerprints: Saved, distance: int) -> DataFrame:
    """Return all pairs `src` > `dst` of distinct `fingerprint` values within `distance` bits.

    Pairs are not deduplicated: each appears once per part in which it was found.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    correlations = bit_correlations(fingerprints)
    partitionings = [
        group_bits(correlations, num_parts)
        for num_parts in range(distance + 1, 0, -1)
        if _probe_count(math.ceil(BITS / num_parts), distance // num_parts)
        <= MAX_PROBES
    ]
    masks = sorted(
        {_mask(bits) for partitioning in partitionings for bits in partitioning}
    )
    mask_col = F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")
    exploded_df = fingerprints.rows.select(F.col("fingerprint").alias("dst"), mask_col)
    index = Saved(exploded_df.withColumn("key", F.col("dst").bitwiseAND(F.col("mask"))))
    broadcast_stats = fingerprints.rows.sparkSession.sparkContext.broadcast(
        _compute_bucket_stats(partitionings, index, fingerprints.count, distance)
    )

    def plan_probes(batches: Batches) -> Iterator[Sequence]:
        for queries in (batch["fingerprint"].to_numpy() for batch in batches):
            plans = [
                allocate_thresholds([part.costs(queries) for part in parts], distance)
                for parts in broadcast_stats.value
            ]
            best_plan = np.argmin([cost for cost, _ in plans], axis=0)
            for plan_idx, parts in enumerate(broadcast_stats.value):
                selected = best_plan == plan_idx
                for part, thresholds in zip(parts, plans[plan_idx][1]):
                    yield from _probe_rows(
                        part, queries[selected], thresholds[selected]
                    )

    queries_df = fingerprints.rows.select("fingerprint")
    probes_df = map_columns(
        queries_df, plan_probes, "src bigint, mask bigint, key bigint"
    )
    hamming_distance = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    candidates_df = skew_aware_join(index, probes_df, "mask", "key")
    return candidates_df.where(
        (F.col("src") > F.col("dst")) & (hamming_distance <= distance)
    ).select("src", "dst")


def _probe_rows(
    part: _Part, queries: np.ndarray, thresholds: np.ndarray
) -> Iterator[Sequence]:
    for threshold in range(len(part.flips)):
        selected_queries = queries[thresholds == threshold]
        for rows, keys in part.probes(selected_queries, threshold):
            yield selected_queries[rows].repeat(keys.shape[1]), np.full(
                keys.size, part.mask
            ), keys.ravel()
