"""As-of joins: match each row with the nearest event before or after it.

Both inputs are unioned and scanned in order. No row pairs are generated, so the cost is that of
a sort even if both sides are skewed on the same key. Join keys and timestamps must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.operators.ordered import with_running_extreme


def _event(events_df: DataFrame, keys: Sequence[str], time_col: str) -> Column:
    payload_cols = [name for name in events_df.columns if name not in (*keys, time_col)]
    return F.struct(time_col, *payload_cols).alias("_event")


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    forward: bool = False,
    strict: bool = False,
    within_seconds: int | None = None,
) -> DataFrame:
    """Add a `match` struct to `df` holding the nearest event with the same keys, or null.

    Searches backward in time unless `forward` is set. `strict` excludes events with the same
    timestamp as the row. Ties between simultaneous events are broken column by column: a
    forward search takes the smallest and a backward search the largest.
    """
    sign = -1 if forward else 1
    left_df = df.select(
        "*",
        (F.unix_micros(row_time) * sign).alias("_position"),
        F.lit(0).alias("_side"),
        F.xxhash64(*df.columns).alias("_spread"),
    )
    right_df = events_df.select(
        *keys,
        (F.unix_micros(event_time) * sign).alias("_position"),
        F.lit(1 if strict else -1).alias("_side"),
        F.xxhash64(*events_df.columns).alias("_spread"),
        _event(events_df, keys, event_time),
    )
    # `_spread` lets range partitioning split rows that have the same keys and timestamp.
    matched_df = with_running_extreme(
        left_df.unionByName(right_df, allowMissingColumns=True),
        keys,
        ["_position", "_side", "_spread"],
        F.col("_event"),
        "match",
        greatest=not forward,
    )
    match = F.col("match")
    if within_seconds is not None:
        delta_micros = F.abs(F.unix_micros(match[event_time]) - F.unix_micros(row_time))
        match = F.when(delta_micros <= within_seconds * utc.MICROS_PER_SECOND, match)
    return matched_df.where(F.col("_side") == 0).select(
        *df.columns, match.alias("match")
    )


def bucketed_as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    within_seconds: int,
) -> DataFrame:
    """Run a forward `as_of_join` with a tolerance of a few seconds, in a single shuffle.

    Time is split into buckets of `within_seconds`, and each event goes to its own bucket and the
    previous one. This distributes a hot key across its time buckets.
    """
    event_bucket = utc.period(event_time, within_seconds)
    right_df = events_df.select(
        *keys,
        F.explode(F.array(event_bucket, event_bucket - 1)).alias("_period"),
        _event(events_df, keys, event_time),
    )
    left_df = df.withColumn("_period", utc.period(row_time, within_seconds))
    is_left_row = F.col("_event").isNull()
    latest_first = F.coalesce(F.col("_event")[event_time], row_time).desc(), is_left_row
    bucket_window = Window.partitionBy(*keys, "_period").orderBy(*latest_first)
    matched_df = left_df.unionByName(right_df, allowMissingColumns=True).withColumn(
        "match",
        F.min("_event").over(bucket_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    delta_micros = F.unix_micros(F.col("match")[event_time]) - F.unix_micros(row_time)
    match = F.when(
        delta_micros <= within_seconds * utc.MICROS_PER_SECOND, F.col("match")
    )
    return matched_df.where(is_left_row).select(*df.columns, match.alias("match"))
