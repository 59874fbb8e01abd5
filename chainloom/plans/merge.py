"""Incremental updates that keep the staged table and its daily summary equal to a full rebuild."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainloom.functions.amounts import total
from chainloom.ingest.messages import accepted_rows
from chainloom.operators.key_filter import KeyFilter, find_duplicate_keys
from chainloom.operators.ranking import first_per_key
from chainloom.operators.scratch import Saved, scratch_scope
from chainloom.operators.skew import semi_join
from chainloom.plans.daily_marts import DailyMart
from chainloom.plans.staging import EARLIEST_FIRST, store_staged
from chainloom.sources.inputs import Data, read_input
from chainloom.sources.transaction_table import (
    RAW_TABLE,
    STAGED_TABLE,
    ORIGINAL_CHAIN_EXPR,
    TransactionTable,
    from_stored,
    in_partitions,
    partition_name,
    to_stored,
)
from chainloom.sources.warehouse import (
    Warehouse,
    collect_dates,
    date_filter,
    write_defaults,
)


class StagedMerge:
    """An upsert of incoming transactions into a stored staged table.

    Only the 8-byte `hash_key` is scanned across the whole table, and only potential duplicates
    are shuffled by hash. New hashes are appended. A partition is rewritten only if one of its rows
    is superseded by an earlier duplicate, and its other rows are copied without a shuffle. The
    merge is idempotent, and rerunning it with the same rows completes an interrupted merge.
    """

    def __init__(self, staged: TransactionTable, incoming_df: DataFrame):
        self._staged = staged
        self._tag = f"merge-{uuid.uuid4().hex[:12]}:"
        self._is_new = F.coalesce(
            F.col("written_by").startswith(self._tag), F.lit(False)
        )
        tagged = incoming_df.withColumn("written_by", F.lit(self._tag + "inserted"))
        with write_defaults(incoming_df.sparkSession):
            incoming = Saved(to_stored(tagged))
        stored, key = staged.read(), F.col("hash_key")
        matched_df = semi_join(stored, incoming, ["hash_key"]).select(
            "hash_key", "block_date"
        )
        matched = Saved(matched_df, days=collect_dates("block_date"))
        self._contested = KeyFilter(
            matched.rows.select(key).union(find_duplicate_keys(incoming.rows, key))
        )

        incoming_conflicts, inserts = self._contested.split(incoming.rows, key)
        self._winners = inserts.withColumn("hash_arrived", F.lit(True))
        self._has_arrivals = incoming.count > 0
        self._shrinking: list[str] = []
        if self._contested.words.count:
            pruned = stored.where(date_filter("block_date", matched.measures["days"]))
            stored_conflicts, _ = self._contested.split(pruned, key)
            self._contest(incoming_conflicts, stored_conflicts)

    def _contest(
        self, incoming_conflicts: DataFrame, stored_conflicts: DataFrame
    ) -> None:
        """Resolve conflicts by keeping the earliest row per hash. Ties keep the stored row.

        Retained stored rows are also added to `_winners`, so a rewrite need not find them again.
        """
        order = [
            F.expr(ORIGINAL_CHAIN_EXPR) if name == "chain" else name
            for name in EARLIEST_FIRST
        ]
        candidates = first_per_key(incoming_conflicts, ["tx_hash"], order)
        window = Window.partitionBy("tx_hash").orderBy(*order, self._is_new)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = candidates.unionByName(stored_conflicts).withColumns(
            {
                "is_first": F.row_number().over(window) == 1,
                "replaces": self._is_new & F.lead("tx_hash").over(window).isNotNull(),
                "hash_arrived": F.bool_or(self._is_new).over(full_window),
            }
        )
        is_superseded = F.col("hash_arrived") & ~F.col("is_first")
        with write_defaults(ranked.sparkSession):
            resolved = Saved(
                ranked.where(~(is_superseded & self._is_new)),
                shrinking=F.collect_set(F.when(is_superseded, partition_name())),
            )
        tag = F.when(F.col("replaces"), self._tag + "updated").otherwise(
            F.col("written_by")
        )
        retained = resolved.rows.where(~is_superseded).withColumn("written_by", tag)
        self._winners = self._winners.unionByName(
            retained.select(*self._winners.columns)
        )
        self._shrinking = list(resolved.measures["shrinking"])

    def _rewrite(self, partition_filter: Column) -> None:
        stored = self._staged.read().where(partition_filter)
        _, unchanged = self._contested.split(stored, F.col("hash_key"))
        merged = self._winners.where(partition_filter).drop("hash_arrived")
        partitions = [name.split("/") for name in self._shrinking]
        self._staged.replace_partitions(merged, partitions, unchanged)

    def apply(self) -> None:
        """Write the changes, inserting before deleting so that no hash is ever missing."""
        needs_rewrite = in_partitions(self._shrinking)
        if self._has_arrivals:
            to_append = self._winners.where(self._is_new & ~needs_rewrite).drop(
                "hash_arrived"
            )
            self._staged.append(to_append.hint("rebalance", "chain", "block_date"))
        if self._shrinking:
            self._rewrite(needs_rewrite)

    def outcome(self, *extra_columns: str) -> DataFrame:
        """Return the merged transactions for the incoming hashes without rereading the table."""
        return from_stored(self._winners.where("hash_arrived"), *extra_columns)

    def action(self) -> Column:
        """Return this merge's action for a stored row: `inserted`, `updated` or `kept`."""
        writer = F.col("written_by")
        from_this_merge = writer.startswith(self._tag)
        return F.when(from_this_merge, F.substring_index(writer, ":", -1)).otherwise(
            "kept"
        )


def daily_totals(staged: DataFrame) -> DataFrame:
    """Aggregate transaction count, ether value and fees per chain and `block_date`."""
    return staged.groupBy("chain", "block_date").agg(
        F.count("*").alias("tx_count"),
        total("value_eth").alias("total_value_eth"),
        total("tx_fee_eth").alias("total_fee_eth"),
    )


def open_staged_table(warehouse: Warehouse, data: Data) -> TransactionTable:
    """Return the warehouse's staged table, building it from the raw input on first use."""
    staged = TransactionTable(warehouse, STAGED_TABLE)
    if staged.is_new():
        return store_staged(warehouse, read_input(warehouse.spark, data, RAW_TABLE))
    return staged


def _merge_messages(staged: TransactionTable, data: Data) -> StagedMerge:
    with scratch_scope():
        merge = StagedMerge(
            staged, accepted_rows(read_input(staged.spark, data, "topic_messages"))
        )
        merge.apply()
    return merge


def merge_staged_increment(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the topic messages into the stored staged table.

    Returns the whole table, with this run's action for each row in `merge_action`.
    """
    staged = open_staged_table(warehouse or Warehouse.scratch(spark), data)
    merge = _merge_messages(staged, data)
    transactions = staged.transactions("written_by")
    return transactions.withColumn("merge_action", merge.action()).drop("written_by")


def refresh_daily_summary(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally refresh the `daily_totals` table with new and late-arriving messages.

    The messages are merged into the staged table, and every day that this or any other job has
    changed there is recomputed. Returns the summary, with each group's count from before the
    refresh in `tx_count_before`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    staged = open_staged_table(warehouse, data)
    summary = DailyMart(warehouse, "daily_totals", staged, daily_totals)
    if summary.table.is_new():
        summary.refresh()
    join_keys = ["chain", "block_date"]
    before = Saved(
        summary.read().select(*join_keys, F.col("tx_count").alias("tx_count_before"))
    )
    _merge_messages(staged, data)
    summary.refresh()
    return (
        summary.read()
        .join(before.rows, join_keys, "left")
        .fillna({"tx_count_before": 0})
    )
