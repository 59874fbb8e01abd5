"""Set similarity join that finds contracts with largely overlapping callers.

A self-join on caller becomes quadratic as soon as one bot calls every contract, and MinHash
bucketing only reduces that by a constant factor. This module uses prefix filtering instead: each
contract's callers are sorted by ascending frequency. Sufficiently similar sets must overlap in
their prefixes, so only those rare callers generate candidate pairs, which are then verified
exactly. See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainloom.functions.transactions import has_call_data, is_address, selector
from chainloom.operators.scratch import Saved, scratch_scope
from chainloom.operators.skew import (
    find_hot_keys,
    skew_aware_join,
    salted_join,
    with_group_totals,
)
from chainloom.plans.staging import read_staged
from chainloom.sources.inputs import Data

# Number of hash buckets used to break ties between callers with the same frequency.
TIE_CLASSES = 1024
# Floating-point tolerance, so a bound such as 0.4 * 15 is not rounded up to the next integer.
EPSILON = 1e-9
# Extend each prefix by this fraction of the set size. Every extra caller raises the required
# prefix overlap by one.
EXTRA_DEPTH = 0.05
# Approximate number of contracts per tile when pairing contracts with identical caller sets.
TILE_CONTRACTS = 256


def _rank_callers_by_frequency(contract_callers: Saved, min_callers: int) -> Saved:
    """Add the contract's caller count (`size`) and the number of lower-ranked callers (`rarer`)."""
    tiebreaker = F.pmod(F.xxhash64("caller"), F.lit(TIE_CLASSES))
    levels_df = contract_callers.rows.groupBy("caller").agg(
        (F.count("*") * TIE_CLASSES + tiebreaker).alias("level")
    )
    with_levels = Saved(skew_aware_join(contract_callers, levels_df, "caller"))
    # Run the window over each contract's histogram of levels rather than its individual callers.
    contract_window = Window.partitionBy("contract")
    histogram_df = (
        with_levels.rows.groupBy("contract", "level")
        .count()
        .select(
            "contract",
            "level",
            (
                F.sum("count").over(contract_window.orderBy("level")) - F.col("count")
            ).alias("rarer"),
            F.sum("count").over(contract_window).alias("size"),
        )
    )
    # A caller of only one contract counts towards its set size but cannot be in an intersection.
    eligible_df = histogram_df.where(
        (F.col("size") >= min_callers) & (F.col("level") >= 2 * TIE_CLASSES)
    )
    ranked = Saved(
        skew_aware_join(with_levels, eligible_df, "contract", "level").drop("level")
    )
    with_levels.discard()
    return ranked


def _generate_candidate_pairs(ranked: Saved, threshold: float) -> DataFrame:
    """Return all (`small`, `large`) contract pairs that could meet the similarity threshold."""

    def prefix_extension(size: Column) -> Column:
        return F.floor(size * min(EXTRA_DEPTH, threshold / 2))

    def is_in_prefix(
        size: Column, rank: Column, min_overlap: Column, extension: Column
    ) -> Column:
        return rank <= size - F.ceil(min_overlap - EPSILON) + extension

    def select_prefixes(side: str, overlap_ratio: float) -> DataFrame:
        size = F.col("size")
        prefix_df = ranked.rows.where(
            is_in_prefix(
                size, F.col("rarer"), size * overlap_ratio, prefix_extension(size)
            )
        )
        projected_df = prefix_df.select("caller", "contract", "size", "rarer")
        return projected_df.toDF("caller", side, f"{side}_size", f"{side}_rarer")

    small_size = F.col("small_size")
    large_size = F.col("large_size")
    min_overlap = (small_size + large_size) * (threshold / (1 + threshold))
    prefix_matches_df = salted_join(
        select_prefixes("large", threshold),
        select_prefixes("small", 2 * threshold / (1 + threshold)),
        ["caller"],
        find_hot_keys(ranked, "caller"),
    ).where(
        (
            (small_size < large_size)
            | ((small_size == large_size) & (F.col("small") < F.col("large")))
        )
        & (small_size >= large_size * threshold - EPSILON)
        & is_in_prefix(
            small_size, F.col("small_rarer"), min_overlap, prefix_extension(small_size)
        )
        & is_in_prefix(
            large_size, F.col("large_rarer"), min_overlap, prefix_extension(small_size)
        )
    )
    pairs_df = prefix_matches_df.groupBy(
        "small", "large", "small_size", "large_size"
    ).count()
    return pairs_df.where(F.col("count") > prefix_extension(small_size)).drop("count")


def _verify_candidate_pairs(ranked: Saved, threshold: float) -> DataFrame:
    """Return the (`small`, `large`) candidates whose exact `similarity` meets the threshold."""
    callers_df = ranked.rows.select("contract", "caller")
    probes_df = salted_join(
        callers_df.toDF("small", "caller"),
        _generate_candidate_pairs(ranked, threshold),
        ["small"],
        find_hot_keys(ranked, "contract"),
    )
    intersection_size = F.count("*")
    similarity = intersection_size / (
        F.col("small_size") + F.col("large_size") - intersection_size
    )
    return (
        probes_df.join(
            callers_df.toDF("large", "caller"), ["large", "caller"], "left_semi"
        )
        .groupBy("small", "large", "small_size", "large_size")
        .agg(similarity.alias("similarity"))
        .where(F.col("similarity") >= threshold - EPSILON)
        .select("small", "large", "similarity")
    )


def _group_identical_contracts(contract_callers: Saved, min_callers: int) -> Saved:
    """Group contracts with identical caller sets, using the minimum `contract` as the `family` key.

    Large groups are split into `tiles` hash buckets, and `tile` is the contract's bucket.
    """
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "caller")) for seed in range(2))
    )
    digests_df = contract_callers.rows.groupBy("contract").agg(
        F.count("*").alias("size"), digest.alias("digest")
    )
    group_aggs = dict(
        family=F.min("contract"), tiles=F.ceil(F.count("*") / TILE_CONTRACTS)
    )
    members_df = with_group_totals(
        Saved(digests_df.where(F.col("size") >= min_callers)), "digest", **group_aggs
    )
    tile = F.pmod(F.xxhash64("contract"), "tiles").alias("tile")
    return Saved(members_df.select("contract", *group_aggs, tile))


def _expand_group_members(
    pairs_df: DataFrame, groups_df: DataFrame, side: str
) -> DataFrame:
    """Expand each pair to one row per member of the group in `side`, parallelised by tile."""
    tiles_df = groups_df.select("family", "tile").distinct().toDF(side, "tile")
    members_df = groups_df.select("family", "tile", "contract").toDF(
        side, "tile", "member"
    )
    expanded_df = pairs_df.join(tiles_df, side).join(members_df, [side, "tile"])
    return expanded_df.withColumn(side, F.col("member")).select(*pairs_df.columns)


def find_similar_pairs(
    calls: DataFrame, threshold: float = 0.4, min_callers: int = 5
) -> DataFrame:
    """Find all contract pairs whose caller sets have a Jaccard similarity of at least `threshold`.

    `calls` has the columns `contract` and `caller`. No pairs are missed and similarities are exact.
    Identical caller sets are deduplicated before candidate generation and verification.
    """
    with scratch_scope() as retained:
        contract_callers = Saved(calls.select("contract", "caller").distinct())
        groups = _group_identical_contracts(contract_callers, min_callers)
        representatives_df = groups.rows.where("contract = family").select("contract")
        ranked = _rank_callers_by_frequency(
            Saved(skew_aware_join(contract_callers, representatives_df, "contract")),
            min_callers,
        )
        retained += [groups, ranked]
    self_pairs_df = representatives_df.select("contract", "contract", F.lit(1.0))
    pairs_df = _verify_candidate_pairs(ranked, threshold).union(self_pairs_df)
    pairs_df = pairs_df.withColumn("across", F.col("small") != F.col("large"))
    for side in ("small", "large"):
        pairs_df = _expand_group_members(pairs_df, groups.rows, side)
    return pairs_df.where("across OR small < large").select(
        F.least("small", "large").alias("contract_a"),
        F.greatest("small", "large").alias("contract_b"),
        F.col("similarity").alias("similarity_estimate"),
    )


def approx_similar_contracts(spark: SparkSession, data: Data) -> DataFrame:
    """Find contract pairs with five or more callers each and Jaccard similarity of at least 0.4."""
    staged_df = read_staged(spark, data, call_data=selector())
    calls_df = staged_df.where(
        is_address("from_address") & is_address("to_address") & has_call_data()
    )
    return find_similar_pairs(
        calls_df.select("to_address", "from_address").toDF("contract", "caller")
    )
