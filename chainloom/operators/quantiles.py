"""Exact quantiles for groups of any size.

Spark's `percentile` collects a group's distinct values in one task's memory. Here they are
counted and ranked across the cluster, and a regular aggregation selects the requested ranks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.operators.ordered import with_running_count


def ranked_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its position in the sorted group.

    Group the result by `keys` and aggregate it with `nearest_rank` or `interpolated_percentile`.
    `extra_aggs` are additional aggregates to compute per distinct value.
    """
    counts_df = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("value_count"), *extra_aggs)
    )
    return with_running_count(counts_df, keys, [value_col], F.col("value_count"))


def group_size() -> Column:
    """Aggregate: the number of values in the group, including duplicates."""
    return F.max("group_count")


def nearest_rank(value_col: str, percent: int) -> Column:
    """Aggregate: the smallest value with at least `percent` of the group at or below it."""
    reaches_percentile = (F.col("count_before") + F.col("value_count")) * 100 >= F.col(
        "group_count"
    ) * percent
    return F.min(F.when(reaches_percentile, F.col(value_col)))


def interpolated_percentile(value_col: str, percent: int) -> Column:
    """Aggregate: the value at position p * (n - 1), linearly interpolated between neighbours."""

    def get_value_at(position: Column) -> Column:
        return F.max(F.when(F.col("count_before") <= position, F.col(value_col)))

    lower_position = F.floor((F.col("group_count") - 1) * percent / 100)
    fraction = (group_size() - 1) * percent % 100 / 100
    lower_value = get_value_at(lower_position)
    upper_value = get_value_at(lower_position + 1)
    return lower_value + (upper_value - lower_value) * fraction
