"""Skew-aware joins and group aggregates that distribute hot keys across tasks."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.operators.scratch import Saved

# A key with fewer rows than this is cheap for one task, whatever its share of the table.
MIN_HOT_ROWS = 100_000
# Maximum number of keys that Spark's frequent-items sketch can track.
SKETCH_KEYS = 1_000_000
# A hot key's salt buckets are sized so that this many fill an average shuffle partition.
SALTS_PER_PARTITION = 4
# Amounts to a few tens of megabytes of hashes or addresses.
MAX_BROADCAST_KEYS = 250_000

SALT_COLUMN = "_lane"

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = Mapping[int, int]


def find_hot_keys(table: Saved, *keys: Column | str) -> dict[int, int]:
    """Find the keys that would fill at least half of an average shuffle partition.

    A frequent-items sketch finds them in one scan. Its approximation errors affect only the
    partition balance of `salted_join`, never the result.
    """
    if table.count < MIN_HOT_ROWS:
        return {}
    num_partitions = int(
        table.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_partition = table.count / num_partitions
    # At most 2 * num_partitions keys can reach the threshold.
    max_tracked = min(max(32 * num_partitions, 4096), SKETCH_KEYS)
    hashes_df = table.rows.select(F.xxhash64(*keys).alias("key"))
    top_keys_df = hashes_df.selectExpr(
        f"approx_top_k(key, {min(2 * num_partitions, max_tracked)}, {max_tracked})"
    )
    return {
        key: math.ceil(count / rows_per_partition * SALTS_PER_PARTITION)
        for key, count in top_keys_df.first()[0]
        if count >= max(MIN_HOT_ROWS, rows_per_partition / 2)
    }


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, distributing the `hot_keys` of `df` across salt buckets.

    Only the rows of `other` with those keys are replicated. The salt must be deterministic across
    task retries, so it is a hash of the row excluding double columns, whose last bits can vary.
    """
    if not hot_keys:
        return df.join(other, list(keys), how)
    key_hash = F.xxhash64(*keys)
    salt_counts_by_key = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    # Spark map lookups are linear scans, whereas `isin` on literals uses a set.
    salt_count = F.when(
        key_hash.isin(list(hot_keys)), salt_counts_by_key[key_hash]
    ).otherwise(1)
    deterministic_cols = [
        name for name, sql_type in df.dtypes if "double" not in sql_type
    ]
    salted_df = df.withColumn(
        SALT_COLUMN, F.pmod(F.hash(*deterministic_cols), salt_count)
    )
    replicated_df = other.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def skew_aware_join(
    table: Saved, other: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized table to `other`, detecting and salting the table's hot keys."""
    return salted_join(table.rows, other, keys, find_hot_keys(table, *keys), how)


def can_broadcast(row_count: int) -> bool:
    """Return whether `row_count` narrow rows are few enough to broadcast."""
    return row_count <= MAX_BROADCAST_KEYS


def semi_join(df: DataFrame, lookup: Saved, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys occur in `lookup`, broadcasting it if it is small.

    Otherwise `df` is shuffled on the join keys, so it must not have any hot keys.
    """
    keys_df = lookup.rows.select(*keys)
    keys_df = (
        F.broadcast(keys_df) if can_broadcast(lookup.count) else keys_df.distinct()
    )
    return df.join(keys_df, list(keys), "left_semi")


def prefilter_if_broadcastable(
    df: DataFrame, lookup: Saved, keys: Sequence[str]
) -> DataFrame:
    """Apply `semi_join` if `lookup` can be broadcast, and otherwise return `df` unchanged."""
    return semi_join(df, lookup, keys) if can_broadcast(lookup.count) else df


def with_group_totals(table: Saved, *keys: str, **totals: Column) -> DataFrame:
    """Add group-level aggregates to each row, without shuffling a whole group into one task."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in totals.items())
    return skew_aware_join(table, table.rows.groupBy(*keys).agg(*agg_exprs), *keys)
