"""Running aggregates for groups that are too large for one task.

A window sorts each of its groups in a single task, and here a group may be a whole chain. These
operators use a parallel prefix scan: range-partition the rows evenly, run the window within each
partition, and carry one aggregate per group and partition across partition boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chainloom.operators.scratch import Saved

RANGE_PARTITION_ID = "_slice"


def _range_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add range partition IDs, and materialize the result because boundaries vary between runs."""
    return Saved(
        df.repartitionByRange(*columns).withColumn(
            RANGE_PARTITION_ID, F.spark_partition_id()
        )
    ).rows


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add per-group sums of `weight`: `count_before` for preceding rows, `group_count` for all."""
    partitioned_df = _range_partition(df, [*keys, *order_by])
    offsets_df = (
        partitioned_df.groupBy(*keys, RANGE_PARTITION_ID)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            RANGE_PARTITION_ID,
            F.sum("_weight")
            .over(_preceding_rows_window(keys, [RANGE_PARTITION_ID]))
            .alias("_offset"),
            F.sum("_weight").over(Window.partitionBy(*keys)).alias("group_count"),
        )
    )
    local_count = F.sum(weight).over(
        _preceding_rows_window([*keys, RANGE_PARTITION_ID], order_by)
    )
    count_before = F.coalesce("_offset", F.lit(0)) + F.coalesce(local_count, F.lit(0))
    counted_df = partitioned_df.join(
        offsets_df, [*keys, RANGE_PARTITION_ID]
    ).withColumn("count_before", count_before)
    return counted_df.drop(RANGE_PARTITION_ID, "_offset")


def with_running_extreme(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    greatest: bool = True,
) -> DataFrame:
    """Add `output_col`, the maximum or minimum non-null `value` in the group's preceding rows."""
    agg_fn: Callable[[Column], Column] = F.max if greatest else F.min
    combine_fn = F.greatest if greatest else F.least
    partitioned_df = _range_partition(df, [*keys, *order_by])
    carryover_df = (
        partitioned_df.groupBy(*keys, RANGE_PARTITION_ID)
        .agg(agg_fn(value).alias("_carried"))
        .withColumn(
            "_carried",
            agg_fn(F.col("_carried")).over(
                _preceding_rows_window(keys, [RANGE_PARTITION_ID])
            ),
        )
        .where(F.col("_carried").isNotNull())
    )
    local_extreme = agg_fn(value).over(
        _preceding_rows_window([*keys, RANGE_PARTITION_ID], order_by)
    )
    # Only a partition's first group can start earlier, so at most one row each is broadcast.
    joined_df = partitioned_df.join(
        F.broadcast(carryover_df), [*keys, RANGE_PARTITION_ID], "left"
    )
    return joined_df.withColumn(
        output_col, combine_fn(F.col("_carried"), local_extreme)
    ).drop(RANGE_PARTITION_ID, "_carried")
