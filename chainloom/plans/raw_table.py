"""Raw table maintenance: history import, topic replay and compaction."""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.operators.key_filter import KeyFilter, find_duplicate_keys
from chainloom.operators.scratch import Saved, scratch_scope
from chainloom.schemas import TRANSACTION_COLUMNS
from chainloom.session import setting
from chainloom.sources.inputs import Data, read_input
from chainloom.sources.topics import LandedTopics, Topics
from chainloom.sources.transaction_table import (
    RAW_TABLE,
    TransactionTable,
    from_stored,
    to_stored,
)
from chainloom.sources.warehouse import Warehouse, date_filter
from chainloom.streaming.load import RawLoad

PARTITION = ["chain", "block_date"]


def import_history(raw: TransactionTable, data: Data) -> None:
    """Overwrite the table with the `raw_transactions` input. The input is never modified."""
    raw.rebuild(to_stored(read_input(raw.spark, data, RAW_TABLE)))


def open_raw_table(
    warehouse: Warehouse,
    data: Data,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> TransactionTable:
    """Return the warehouse's raw table, importing the input on first use."""
    raw = TransactionTable(warehouse, RAW_TABLE, file_format, options)
    if raw.is_new():
        import_history(raw, data)
    return raw


def _partition_sizes(stored: DataFrame, alias: str) -> DataFrame:
    return (
        from_stored(stored, "block_date")
        .groupBy(*PARTITION)
        .agg(F.count("*").alias(alias))
    )


def replay(
    warehouse: Warehouse, raw: TransactionTable, topics: Topics, name: str | None = None
) -> DataFrame:
    """Load the topics from their earliest offsets and return row counts per chain and day.

    Progress is checkpointed under `name`. Pass the same name again to resume a replay.
    """
    name = name or f"replay_{uuid.uuid4().hex[:12]}"
    is_replayed = F.coalesce(F.col("written_by").startswith(f"{name}:"), F.lit(False))
    before = Saved(_partition_sizes(raw.read().where(~is_replayed), "rows_before"))
    RawLoad(
        warehouse, topics, raw, start="earliest", name=name, log_offsets=False
    ).drain()
    after = (
        raw.transactions("block_date", "written_by")
        .groupBy(*PARTITION)
        .agg(
            F.count_if(is_replayed).alias("rows_added"),
            F.count("*").alias("rows_after"),
        )
    )
    return before.rows.join(after, PARTITION, "full").fillna(0)


def _drop_exact_duplicates(stored: DataFrame) -> DataFrame:
    """Deduplicate identical stored rows, shuffling only the potential duplicates."""
    # Exact duplicates match on these narrow columns, and few other rows do.
    key = F.xxhash64("hash_key", "block_number", "ingested_at")
    # Disable partition coalescing: keys are small in a shuffle but large in a task's hash table.
    with setting(
        stored.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        key_filter = KeyFilter(find_duplicate_keys(stored, key))
    candidates, unique = (
        from_stored(df, "written_by") for df in key_filter.split(stored, key)
    )
    # Group by the hash first, so the sort-based aggregation rarely compares a second column.
    group_columns = sorted(TRANSACTION_COLUMNS, key=lambda name: name != "tx_hash")
    deduplicated = candidates.groupBy(*group_columns).agg(
        F.min("written_by").alias("written_by")
    )
    return to_stored(unique.unionByName(deduplicated))


def compact(raw: TransactionTable, days: Iterable[str] | None = None) -> DataFrame:
    """Compact the table, or only the given ISO `days`, and drop exact duplicates.

    The table switches to the new files only when all are written, so an interrupted run loses
    no data. Pause jobs that append to the table first: compaction aborts if it detects new
    rows. Returns each partition's `rows_before` and `rows_after`.
    """
    partition_filter = F.lit(True) if days is None else date_filter("block_date", days)
    stored = raw.read().where(partition_filter)
    before = Saved(_partition_sizes(stored, "rows_before"), total=F.sum("rows_before"))
    with scratch_scope():
        output_dir = raw.prepare(
            _drop_exact_duplicates(stored), "whole" if days is None else "parts"
        )
    if raw.read().where(partition_filter).count() != (before.measures["total"] or 0):
        raise RuntimeError(
            "rows were appended during compaction; the table is unchanged"
        )
    raw.publish(output_dir)
    after = _partition_sizes(raw.read().where(partition_filter), "rows_after")
    return before.rows.join(after, PARTITION, "full").fillna(0)


def replay_topics_into_raw(
    spark: SparkSession,
    data: Data,
    warehouse: Warehouse | None = None,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replay the topics from the beginning into the existing raw table, keeping its history.

    Nothing is deduplicated. Returns `rows_before`, `rows_added` and `rows_after` per chain and day.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = open_raw_table(warehouse, data, file_format, options)
    return replay(warehouse, raw, LandedTopics(data))
