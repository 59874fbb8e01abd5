"""Sinks for streaming micro-batches."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.sources.warehouse import Table, Warehouse, collect_dates, date_filter


@dataclass(frozen=True)
class Batch:
    """Identifies one micro-batch. `is_repeat` is true if an earlier run may have started it.

    Batch numbers reset with a new checkpoint, which also has a new `query_id`.
    """

    stream: str
    number: int
    is_repeat: bool = False
    query_id: str = ""
    # Lower bound on the UTC write date across all attempts at this batch.
    not_before: date = date.min

    @property
    def tag(self) -> str:
        return f"{self.stream}:{self.query_id[:8]}:{self.number}"


class Sink(Protocol):
    def append_batch(self, df: DataFrame, batch: Batch) -> None: ...


def filter_unwritten_rows(
    table: Table, df: DataFrame, batch: Batch, date_column: str
) -> DataFrame:
    """Set `written_by` to the batch tag and exclude rows already written by an earlier attempt.

    Appending the result writes each row exactly once, even after a partial write. Rows are
    subtracted as a multiset, so duplicates within the batch are preserved. The table is read
    only on a retry, and the scan is pruned to the batch's dates in `date_column` or, if that
    column is the write date, to the dates since the first attempt.
    """
    tagged_df = df.withColumn("written_by", F.lit(batch.tag))
    if not batch.is_repeat:
        return tagged_df
    existing_df = table.read().where(F.col("written_by") == batch.tag)
    if date_column in df.columns:
        existing_df = existing_df.where(
            date_filter(date_column, df.agg(collect_dates(date_column)).first()[0])
        )
    else:
        existing_df = existing_df.where(F.col(date_column) >= batch.not_before)
    return tagged_df.exceptAll(existing_df.select(*tagged_df.columns))


class BatchLog(Table):
    """An append-only table with exactly-once batch writes.

    It is partitioned by UTC write date, so appends avoid listing older files.
    """

    def __init__(self, warehouse: Warehouse, name: str, columns: str):
        schema_ddl = f"{columns}, written_by string, written_on date"
        super().__init__(warehouse, name, schema_ddl, ["written_on"], append_only=True)

    def append_batch(self, df: DataFrame, batch: Batch) -> None:
        unwritten_df = filter_unwritten_rows(self, df, batch, "written_on")
        self.append(
            unwritten_df.withColumn("written_on", utc.date(F.current_timestamp()))
        )


@dataclass(frozen=True)
class ConnectorSink:
    """Appends through any Spark connector, such as `jdbc` or a cloud warehouse connector.

    Delivery is at least once. Staging deduplicates rows from retried batches.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def append_batch(self, df: DataFrame, batch: Batch) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()
