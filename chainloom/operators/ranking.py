"""Top-N selection and deduplication per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    size: int,
    rank: str,
) -> DataFrame:
    """Return the first `size` rows of each group, numbered from 1 in the column `rank`.

    For sizes below 1,000 Spark plans a partial `WindowGroupLimit` before the shuffle, so each
    map task emits at most `size` rows per group, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).where(F.col(rank) <= size)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row that sorts first by `order_by`."""
    return top_per_group(rows, keys, order_by, 1, "_position").drop("_position")
