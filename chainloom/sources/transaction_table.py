"""Storage layout of the raw and staged tables, partitioned by chain and UTC block date."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions.transactions import block_date
from chainloom.schemas import TRANSACTION_COLUMNS, TRANSACTION_TYPES, to_ddl
from chainloom.sources.inputs import Dataset
from chainloom.sources.sinks import Batch, filter_unwritten_rows
from chainloom.sources.warehouse import Table, Warehouse, date_filter

RAW_TABLE = "raw_transactions"
STAGED_TABLE = "staged_transactions"

# A payload may contain any chain name, even an empty one. Rows whose chain is not a safe directory
# name go to the `_other` partition, with the original name preserved in `odd_chain`.
FOLDER_NAME_PATTERN = r"\A[a-z][a-z0-9_-]{0,63}\z"
ORIGINAL_CHAIN_EXPR = "coalesce(odd_chain, chain)"

STORED_TYPES = {
    name: sql_type for name, sql_type in TRANSACTION_TYPES.items() if name != "chain"
}
STORED_TYPES |= {
    # One eighth the size of `tx_hash`, for lookups that need a full table scan.
    "hash_key": "bigint",
    "odd_chain": "string",
    "written_by": "string",
    "chain": "string",
    "block_date": "date",
}


def to_stored(df: DataFrame) -> DataFrame:
    """Convert transactions to the storage schema. An optional `written_by` identifies the job."""
    is_path_safe = F.col("chain").rlike(FOLDER_NAME_PATTERN)
    if "written_by" not in df.columns:
        df = df.withColumn("written_by", F.lit(None).cast("string"))
    storage_columns = {
        "hash_key": F.xxhash64("tx_hash"),
        "odd_chain": F.when(~is_path_safe, F.col("chain")),
        "chain": F.when(is_path_safe, F.col("chain")).otherwise("_other"),
        "block_date": block_date(),
    }
    return df.withColumns(storage_columns).select(*STORED_TYPES)


def from_stored(stored_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Restore the original `chain` and select the transaction columns plus `extra_columns`."""
    return stored_df.withColumn("chain", F.expr(ORIGINAL_CHAIN_EXPR)).select(
        *TRANSACTION_COLUMNS, *extra_columns
    )


def partition_name() -> Column:
    """Return a stored row's partition name, formatted as `chain/date`."""
    return F.concat_ws("/", "chain", F.col("block_date").cast("string"))


def partition_dates(partitions: Iterable[str]) -> set[str]:
    """Extract the distinct dates from partition names."""
    return {name.split("/")[1] for name in partitions}


def in_partitions(partitions: list[str]) -> Column:
    """Build a predicate that matches the named partitions and allows partition pruning."""
    return date_filter(
        "block_date", partition_dates(partitions)
    ) & partition_name().isin(partitions)


class TransactionTable(Table):
    """A transaction table that also serves as an exactly-once sink for the load job."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        partition_by = ["chain", "block_date"]
        super().__init__(
            warehouse, name, to_ddl(STORED_TYPES), partition_by, file_format, options
        )
        self._view = f"{name}_rows"

    def transactions(self, *extra_columns: str) -> DataFrame:
        """Read the twelve transaction columns plus `extra_columns`, such as `block_date`."""
        return from_stored(self.read(), *extra_columns)

    def relation(self) -> str:
        """Create a view of the twelve transaction columns and return its name."""
        other_columns = ", ".join(
            name for name in TRANSACTION_COLUMNS if name != "chain"
        )
        query = f"SELECT {ORIGINAL_CHAIN_EXPR} AS chain, {other_columns} FROM {super().relation()}"
        self._warehouse.create_view(self._view, query)
        return self._warehouse.name(self._view)

    def as_input(self) -> Dataset:
        """Return a `Dataset` that exposes this table as a job input of the same name."""
        return Dataset(relations={self._short_name: self.relation()})

    def append_batch(self, df: DataFrame, batch: Batch) -> None:
        unwritten_df = filter_unwritten_rows(self, to_stored(df), batch, "block_date")
        self.append(unwritten_df.hint("rebalance", "chain", "block_date"))
