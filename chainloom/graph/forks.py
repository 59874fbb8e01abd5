"""Detect blocks orphaned by a chain reorganisation and track their transactions' re-inclusion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.ingest.blocks import BLOCK_KEY, parse_valid_blocks
from chainloom.ingest.heads import extract_heads
from chainloom.operators.iterate import iterate_until_converged
from chainloom.operators.ranking import first_per_key
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import (
    find_hot_keys,
    skew_aware_join,
    salted_join,
    with_group_totals,
)
from chainloom.sources.inputs import Data, read_input

BLOCK = ["block_hash", "block_number", "chain"]
ANCESTOR_KEY = ["ancestor_hash", "ancestor_number", "chain"]


def _pointer_jump(state: Saved) -> DataFrame:
    """Propagate each block's tip to its ancestor, then point the block at that ancestor's ancestor."""
    blocks = state.rows
    active = blocks.where("active")
    tips = (
        active.groupBy(*ANCESTOR_KEY).agg(F.max("tip_number")).toDF(*BLOCK, "tip_below")
    )
    pointers = active.select(*BLOCK, *ANCESTOR_KEY[:2]).toDF(
        *ANCESTOR_KEY, "far_hash", "far_number"
    )
    next_ancestors = salted_join(
        active, pointers, ANCESTOR_KEY, find_hot_keys(state, *ANCESTOR_KEY)
    )
    return (
        blocks.select(*BLOCK, "tip_number")
        .join(tips, BLOCK, "left")
        .join(next_ancestors.select(*BLOCK, "far_hash", "far_number"), BLOCK, "left")
        .select(
            *BLOCK,
            F.greatest("tip_number", "tip_below").alias("tip_number"),
            F.col("far_hash").alias("ancestor_hash"),
            F.col("far_number").alias("ancestor_number"),
            F.col("far_hash").isNotNull().alias("active"),
        )
    )


def find_orphans(heads: DataFrame) -> DataFrame:
    """Find each block's tip (highest descendant) and flag it if a same-height block has a higher one.

    After k iterations each block covers its descendants to depth 2**k, so a contiguous chain of a
    million blocks takes twenty iterations.
    """
    announced = heads.where(F.col("block_hash").isNotNull())
    initial = first_per_key(announced, ["block_hash", "chain"], ["frame_id"]).select(
        *BLOCK,
        F.col("block_number").alias("tip_number"),
        F.col("parent_hash").alias("ancestor_hash"),
        (F.col("block_number") - 1).alias("ancestor_number"),
        F.col("parent_hash").isNotNull().alias("active"),
    )
    blocks = iterate_until_converged(initial, _pointer_jump)
    tip = F.col("tip_number")
    with_best_tip = with_group_totals(blocks, "chain", "block_number", best=F.max(tip))
    orphaned = (tip < F.col("best")).alias("orphaned")
    return with_best_tip.select("chain", "block_hash", "block_number", tip, orphaned)


def find_reinclusions(blocks: DataFrame, forks: DataFrame) -> DataFrame:
    """Return each orphaned transaction with the lowest non-orphaned block it was `reincluded_in`.

    `unverified_in` is the lowest block that also contains it but has no hash or was never announced.
    """
    tx_hashes = F.explode("block.transactions.hash").alias("tx_hash")
    exploded = blocks.select(
        *BLOCK_KEY, F.col("block.hash").alias("block_hash"), tx_hashes
    )
    inclusions = Saved(exploded.where(F.col("tx_hash") != "").distinct())
    block_status = forks.select("chain", "block_hash", "orphaned")
    with_status = Saved(
        skew_aware_join(inclusions, block_status, "chain", "block_hash", how="left")
    )
    block_number = F.col("block_number")
    orphaned = F.col("orphaned")
    aggregations = {
        "reincluded_in": F.min(F.when(~orphaned, block_number)),
        "unverified_in": F.min(F.when(orphaned.isNull(), block_number)),
    }
    with_reinclusions = with_group_totals(
        with_status, "chain", "tx_hash", **aggregations
    )
    output_columns = ["chain", "tx_hash", "block_hash", "block_number", *aggregations]
    return with_reinclusions.where("orphaned").select(*output_columns)


def resolve_forks(spark: SparkSession, data: Data) -> DataFrame:
    """Identify orphaned blocks by following the parent hashes of the announced heads."""
    return find_orphans(extract_heads(spark, data))


def orphaned_transactions(spark: SparkSession, data: Data) -> DataFrame:
    """Return transactions orphaned by a reorganisation and the block that re-included each, if any.

    Staging keeps the earliest record, so the staged block may be wrong for these transactions.
    """
    blocks = parse_valid_blocks(read_input(spark, data, "block_responses"))
    return find_reinclusions(blocks, resolve_forks(spark, data))
