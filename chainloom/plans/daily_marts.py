"""Daily aggregates refreshed incrementally from a stored staged table, whichever job changed it."""

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.schemas import to_ddl
from chainloom.sources.transaction_table import TransactionTable
from chainloom.sources.warehouse import Table, Warehouse, date_filter


def day_versions(table: TransactionTable) -> dict[str, str]:
    """Hash each day's file paths. Files are immutable, so the hash also versions their rows."""
    digests = defaultdict(hashlib.sha256)
    for path in sorted(table.read().inputFiles()):
        digests[re.findall("/block_date=([^/]+)", path)[-1]].update(path.encode())
    return {day: digest.hexdigest() for day, digest in digests.items()}


class DailyMart:
    """A table holding the result of `aggregate_fn` on the staged rows, partitioned by `block_date`.

    Each partition records the version of the staged day it was computed from. This lets a refresh
    detect stale partitions, both after another job's writes and after an interrupted refresh.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        staged: TransactionTable,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ):
        self._staged = staged
        self._summarise = aggregate_fn
        column_types = dict(aggregate_fn(staged.transactions("block_date")).dtypes)
        self._columns = list(column_types)
        trailing_column_types = {
            "staged_version": "string",
            "block_date": column_types.pop("block_date"),
        }
        self.table = Table(
            warehouse,
            name,
            to_ddl(column_types | trailing_column_types),
            partition_by=["block_date"],
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*self._columns)

    def refresh(self) -> set[str]:
        """Recompute stale partitions and return their dates."""
        current_versions = day_versions(self._staged)
        day = F.col("block_date").cast("string")
        processed_versions = dict(
            self.table.read().select(day, "staged_version").distinct().collect()
        )
        stale_days = {
            day for day, _ in current_versions.items() ^ processed_versions.items()
        }
        if stale_days:
            staged_df = self._staged.transactions("block_date").where(
                date_filter("block_date", stale_days)
            )
            version_map = F.parse_json(F.lit(json.dumps(current_versions))).cast(
                "map<string, string>"
            )
            refreshed_df = self._summarise(staged_df).withColumn(
                "staged_version", version_map[day]
            )
            self.table.replace_partitions(refreshed_df, [[day] for day in stale_days])
        return stale_days
