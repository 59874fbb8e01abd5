"""A keyed result table maintained by streaming upserts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.operators.ranking import first_per_key
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import semi_join
from chainloom.schemas import to_ddl
from chainloom.sources.sinks import Batch
from chainloom.sources.warehouse import Table, Warehouse


class LiveTable:
    """A merge-on-read table: the view `<name>` over the changelog table `<name>_changes`.

    Each batch appends only the rows it changes, and the view returns the latest version of each
    key. A retried batch reads only versions from earlier batches, so it writes the same rows again
    and the view deduplicates them.

    The changelog is compacted every `fold_every` batches, provided it has grown by more than the
    fraction `fold_growth` since the last compaction. This bounds write amplification.
    Set `partitioned` to partition the changelog by the last value column, which must be a date
    that never changes for a given key.
    """

    fold_every = 120
    fold_growth = 0.25

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key_types: Mapping[str, str],
        value_types: Mapping[str, str],
        partitioned: bool = False,
    ):
        self.keys = list(key_types)
        self.columns = [*key_types, *value_types]
        self._warehouse = warehouse
        self._name = name
        schema = {
            "batch_no": "bigint",
            "deleted": "boolean",
            "folded": "boolean",
            **key_types,
            **value_types,
        }
        partition_by = self.columns[-1:] if partitioned else []
        self._changes = Table(
            warehouse, f"{name}_changes", to_ddl(schema), partition_by
        )
        self._next_number: int | None = None

    def read(self) -> DataFrame:
        """Create or replace the view of the current rows and return it as a DataFrame."""
        self._changes.read()
        query = f"""
            SELECT {", ".join(self.columns)}
            FROM (
                SELECT *, row_number() OVER versions AS age
                FROM {self._changes.name}
                WINDOW versions AS (PARTITION BY {", ".join(self.keys)} ORDER BY batch_no DESC)
            )
            WHERE age = 1 AND NOT deleted
        """
        return self._warehouse.create_view(self._name, query)

    def versions_before(self, batch: Batch) -> DataFrame:
        """Return all row versions written before `batch`."""
        return self._changes.read().where(F.col("batch_no") < batch.number)

    def newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version of each key, excluding deleted keys."""
        return first_per_key(versions, self.keys, [F.desc("batch_no")]).where(
            ~F.col("deleted")
        )

    def upsert(self, df: DataFrame, batch: Batch) -> None:
        """Insert or replace rows by key. Rows with `deleted` set to true delete their key."""
        if batch.number != self._next_number:
            self._check_progress(batch)
            self.read()
        self._next_number = batch.number + 1
        if batch.number and batch.number % self.fold_every == 0:
            self._fold(self.versions_before(batch))
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", F.lit(False))
        metadata_columns = {"batch_no": F.lit(batch.number), "folded": F.lit(False)}
        self._changes.append(df.withColumns(metadata_columns).hint("rebalance"))

    def _fold(self, versions: DataFrame) -> None:
        compacted_count, new_count = versions.agg(
            F.count_if("folded"), F.count_if(~F.col("folded"))
        ).first()
        if new_count > self.fold_growth * compacted_count:
            self._changes.rebuild(
                self.newest(versions).withColumn("folded", F.lit(True))
            )

    def accumulate(
        self, totals: DataFrame, batch: Batch, max_columns: Sequence[str] = ()
    ) -> None:
        """Add a batch's totals to the stored totals by key, taking the max for `max_columns`."""
        if batch.number:
            batch_totals = Saved(totals)
            aggregates = (
                (F.max if name in max_columns else F.sum)(name).alias(name)
                for name in self.columns
                if name not in self.keys
            )
            versions = semi_join(self.versions_before(batch), batch_totals, self.keys)
            stored = self.newest(versions).select(*self.columns)
            totals = (
                batch_totals.rows.unionByName(stored)
                .groupBy(*self.keys)
                .agg(*aggregates)
            )
        self.upsert(totals, batch)

    def _check_progress(self, batch: Batch) -> None:
        is_ahead = F.col("batch_no") > (
            batch.number if batch.is_repeat else batch.number - 1
        )
        if not (
            self._changes.is_new() or self._changes.read().where(is_ahead).isEmpty()
        ):
            raise RuntimeError(
                f"{self._changes.name} is ahead of the checkpoint of {batch.stream}; "
                "a live table and its checkpoint must be reset together"
            )
