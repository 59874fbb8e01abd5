"""Alerts on transactions sent from or to a flagged address."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.functions.transactions import explode_sides
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import skew_aware_join, semi_join, can_broadcast
from chainloom.sources.inputs import Data, read_flagged
from chainloom.sources.sinks import Batch
from chainloom.sources.topics import LandedTopics, Topics
from chainloom.sources.warehouse import Table, Warehouse, collect_dates, date_filter
from chainloom.streaming.job import HashTrackingJob

ALERT_KEY = ["chain", "tx_hash", "side", "address"]
ALERT_COLUMNS = (
    "chain string, tx_hash string, side string, address string, "
    "block_number bigint, value_eth double, first_day date"
)


class FlaggedAlerts(HashTrackingJob):
    """Appends alerts, deduplicated by chain, transaction hash, side and flagged address.

    The labels in `data` are reloaded for every batch, so a new flag applies from the next batch.
    Alerts are partitioned by the date their hash was first seen, so the duplicate check only
    scans that partition.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        topics: Topics,
        data: Data,
        name: str = "flagged_alerts",
    ):
        super().__init__(warehouse, topics, name)
        self.data = data
        self.table = Table(
            warehouse, name, ALERT_COLUMNS, ["first_day"], append_only=True
        )

    def day(self) -> Column:
        return utc.date(F.current_timestamp())

    def handle_sighted(
        self, batch_df: DataFrame, hash_stats: DataFrame, batch: Batch
    ) -> None:
        flagged = Saved(read_flagged(self.spark, self.data))
        parties = batch_df.select(
            "chain", "tx_hash", "block_number", "value_eth", explode_sides()
        )
        if can_broadcast(flagged.count):
            matches = semi_join(parties, flagged, ["address"])
        else:
            matches = skew_aware_join(
                Saved(parties.distinct()), flagged.rows, "address"
            )
        earliest = F.min(F.struct("block_number", "value_eth")).alias("evidence")
        deduplicated = (
            matches.groupBy(*ALERT_KEY).agg(earliest).select(*ALERT_KEY, "evidence.*")
        )
        alerts = Saved(
            deduplicated.join(hash_stats, "tx_hash"), days=collect_dates("first_day")
        )
        if alerts.count:
            stored_alerts = self.table.read().where(
                date_filter("first_day", alerts.measures["days"])
            )
            existing_keys = semi_join(stored_alerts, alerts, ALERT_KEY).select(
                *ALERT_KEY
            )
            self.table.append(alerts.rows.join(existing_keys, ALERT_KEY, "left_anti"))


def stream_flagged_alerts(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Raise one alert for each transaction from or to a flagged address, and return all alerts."""
    job = FlaggedAlerts(warehouse or Warehouse.scratch(spark), LandedTopics(data), data)
    return job.drain().table.read().drop("first_day")
