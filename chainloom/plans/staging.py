"""Staging: deduplicate the raw table to one row per transaction."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chainloom.operators.key_filter import KeyFilter, find_duplicate_keys
from chainloom.operators.ranking import first_per_key
from chainloom.operators.scratch import Saved, scratch_scope
from chainloom.schemas import TIME_COLUMNS, TRANSACTION_COLUMNS
from chainloom.sources.inputs import Data, Dataset, read_input
from chainloom.sources.transaction_table import (
    RAW_TABLE,
    STAGED_TABLE,
    TransactionTable,
    to_stored,
)
from chainloom.sources.warehouse import Warehouse

# Sort by block time first. The other columns break ties, so deduplication is deterministic.
EARLIEST_FIRST = (
    *TIME_COLUMNS,
    *(name for name in TRANSACTION_COLUMNS if name not in ("tx_hash", *TIME_COLUMNS)),
)
# File limit for a write without a shuffle: a fixed number per partition, plus one per N rows.
FILES_PER_PARTITION, ROWS_PER_FILE = 2, 10_000


def keep_earliest(raw: DataFrame) -> DataFrame:
    """Return the earliest row for each hash, across all chains and all history."""
    return first_per_key(raw, ["tx_hash"], EARLIEST_FIRST)


def keep_latest_inclusion(raw: DataFrame) -> DataFrame:
    """Return the row from the latest block for each chain and hash."""
    block_columns = ("block_timestamp", "block_number")
    tiebreakers = [
        name for name in EARLIEST_FIRST if name not in ("chain", *block_columns)
    ]
    return first_per_key(
        raw, ["tx_hash", "chain"], [*map(F.desc, block_columns), *tiebreakers]
    )


def read_staged(
    spark: SparkSession,
    data: Data,
    upto: str = "input_data",
    call_data: Column | None = None,
) -> DataFrame:
    """Read staged transactions with `tx_hash` and the `EARLIEST_FIRST` columns through `upto`.

    Duplicates that tie on all of those columns are equivalent for the report, so later columns
    are neither read nor shuffled. Catalyst cannot prune them, since they are sort keys.

    `call_data` reduces `input_data`, by far the widest column, to what the report needs before
    the shuffle. It must preserve the sort order of duplicates that match on all other columns.
    """
    order = EARLIEST_FIRST[: EARLIEST_FIRST.index(upto) + 1]
    is_stored = STAGED_TABLE in Dataset.of(data).relations
    df = read_input(spark, data, STAGED_TABLE if is_stored else RAW_TABLE)
    if call_data is not None:
        df = df.withColumn("input_data", call_data)
    df = df.select("tx_hash", *order)
    return df if is_stored else first_per_key(df, ["tx_hash"], order)


def _profile_raw(raw: DataFrame) -> tuple[DataFrame, int, bool]:
    """Scan once for the duplicate hash keys, the row count, and whether rows are clustered by day.

    Rows count as clustered if writing them without a shuffle would produce few files. This is an
    estimate, and an error affects only the write strategy.
    """
    count_metrics = Observation()
    layout_metrics = Observation()
    layout = to_stored(raw).select(
        "hash_key",
        F.xxhash64("chain", "block_date").alias("partitions"),
        F.xxhash64("chain", "block_date", F.spark_partition_id()).alias("files"),
    )
    estimates = (
        F.approx_count_distinct(name).alias(name) for name in ("partitions", "files")
    )
    keys = Saved(
        find_duplicate_keys(
            layout.observe(layout_metrics, *estimates), F.col("hash_key"), count_metrics
        )
    ).rows
    if not (row_count := count_metrics.get["rows"]):
        # Spark removes an empty shuffle from the plan, along with any upstream observations.
        return keys, 0, True
    max_files = (
        FILES_PER_PARTITION * layout_metrics.get["partitions"]
        + row_count // ROWS_PER_FILE
    )
    return keys, row_count, layout_metrics.get["files"] <= max_files


def store_staged(
    warehouse: Warehouse, raw: DataFrame, table_name: str = STAGED_TABLE
) -> TransactionTable:
    """Rebuild a staged table from raw rows.

    An initial scan finds the duplicate hashes. Only their rows are sorted and shuffled by hash,
    and all others are written directly to their partition. That write also avoids a shuffle if
    the raw rows are clustered by day, as they are after a load.
    """
    staged = TransactionTable(warehouse, table_name)
    key = F.xxhash64("tx_hash")
    rescan_metrics = Observation()
    with scratch_scope():
        duplicate_keys, row_count, is_clustered_by_day = _profile_raw(raw)
        key_filter = KeyFilter(duplicate_keys)
        candidates, _ = key_filter.split(raw, key)
        _, unique = key_filter.split(
            raw.observe(rescan_metrics, F.count("*").alias("rows")), key
        )
        earliest, unique = to_stored(keep_earliest(candidates)), to_stored(unique)
        if is_clustered_by_day:
            output_dir = staged.prepare(earliest, carried=unique)
        else:
            output_dir = staged.prepare(unique.unionByName(earliest))
    if rescan_metrics.get["rows"] != row_count:
        # A concurrent load added rows, which may be duplicates that the initial scan missed.
        output_dir = staged.prepare(to_stored(keep_earliest(raw)))
    staged.publish(output_dir)
    return staged


def with_stored_staging(warehouse: Warehouse, data: Data) -> Dataset:
    """Return `data` with a staged table for reports to share, building one if it has none.

    Reports get a separate table because the one maintained by merges has rows not in `data`.
    """
    dataset = Dataset.of(data)
    if STAGED_TABLE in dataset.relations:
        return dataset
    raw = read_input(warehouse.spark, dataset, RAW_TABLE)
    staged = store_staged(warehouse, raw, "staged_for_marts")
    return Dataset(
        dataset.folder, {**dataset.relations, STAGED_TABLE: staged.relation()}
    )


def rebuild_staged_table(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store staged transactions partitioned by chain and day, so readers need not deduplicate.

    Returns the row count and block range of every partition written.
    """
    staged = store_staged(
        warehouse or Warehouse.scratch(spark), read_input(spark, data, RAW_TABLE)
    )
    return (
        staged.transactions("block_date")
        .groupBy("chain", "block_date")
        .agg(
            F.count("*").alias("tx_count"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
    )


def stage_latest_inclusion(spark: SparkSession, data: Data) -> DataFrame:
    """Stage transactions, preferring a re-included row to the one orphaned by a chain reorg."""
    return keep_latest_inclusion(read_input(spark, data, RAW_TABLE))
