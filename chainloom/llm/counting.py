"""Size-bounded corpus statistics for broadcast models."""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.llm.tasks import Batches, map_columns


def sum_partition_counts(
    df: DataFrame, count_fn: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Run `count_fn` on each partition and sum the resulting `size` counters element-wise."""

    def nonzero_counts(batches: Batches) -> Iterator[Sequence]:
        counts = count_fn(batches)
        indices = np.flatnonzero(counts)
        yield indices, counts[indices]

    partial_counts = map_columns(df, nonzero_counts, "slot int, count bigint")
    indices, sums = partial_counts.groupBy("slot").sum("count").toArrow().columns
    totals = np.zeros(size, np.int64)
    totals[indices.to_numpy()] = sums.to_numpy()
    return totals


def most_frequent(df: DataFrame, frequency: Column, limit: int) -> DataFrame:
    """Return at most `limit` rows, each with a higher `frequency` than any excluded row.

    The threshold comes from a histogram with log-scale buckets (base 1.1), avoiding a global sort.
    """
    bucket = F.floor(F.log(1.1, frequency))
    histogram = sorted(df.groupBy(bucket).count().collect(), reverse=True)
    totals = accumulate(count for _, count in histogram)
    top_buckets = [
        bucket_id for (bucket_id, _), total in zip(histogram, totals) if total <= limit
    ]
    return df.where(bucket >= top_buckets[-1] if top_buckets else F.lit(False))
