"""Gaps-and-islands operators for integer sequences, such as block numbers and topic offsets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.operators.ordered import with_running_extreme

PAGE_BITS = 16


def consecutive_runs(
    df: DataFrame, keys: Sequence[str], number_col: str, **amounts: Column
) -> DataFrame:
    """Collapse each group's consecutive numbers into `first` to `last` runs, summing `amounts`.

    Runs are split at every multiple of 65,536 to bound the number of rows that one task sorts.
    """
    totals_df = df.groupBy(*keys, number_col).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    paged_df = totals_df.withColumn("_page", F.shiftright(number_col, PAGE_BITS))
    position = (
        F.row_number().over(Window.partitionBy(*keys, "_page").orderBy(number_col)) - 1
    )
    return (
        paged_df.withColumn("_run", F.col(number_col) - position)
        .groupBy(*keys, "_page", "_run")
        .agg(
            F.min(number_col).alias("first"),
            F.max(number_col).alias("last"),
            *(F.sum(name).alias(name) for name in amounts),
        )
        .drop("_page", "_run")
    )


def gaps_between(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximal gaps between each group's runs. Runs may adjoin, overlap or repeat."""
    bounds_df = runs_df.select(*keys, "first", "last")
    running_max_df = with_running_extreme(
        bounds_df, keys, ["first"], F.col("last"), "reached"
    )
    first_missing = F.try_add(F.col("reached"), F.lit(1))
    return running_max_df.where(first_missing < F.col("first")).select(
        *keys,
        first_missing.alias("first_missing"),
        (F.col("first") - 1).alias("last_missing"),
        (F.col("first") - first_missing).alias("missing_count"),
    )
