"""Tests that compare the skew-safe operators with brute-force results on skewed data."""

from pathlib import Path
from random import Random
from unittest.mock import Mock
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainloom.operators import quantiles, skew
from chainloom.operators.as_of import as_of_join, bucketed_as_of_join
from chainloom.operators.ranges import consecutive_runs, gaps_between
from chainloom.operators.scratch import Saved, new_folder, scratch_scope
from chainloom.session import setting
from tests.compare import assert_same_rows
from tests.rows import values


def make_skewed_rows(seed: int, count: int = 300) -> list[dict]:
    """Generate rows with a unique `id` and an often repeated `number`. Most share one hot `key`."""
    rng = Random(seed)
    keys = ["hot"] * 8 + ["warm", "warm", f"only-{seed}"]
    return [
        dict(id=n, key=rng.choice(keys), number=rng.randrange(-40, 99))
        for n in range(count)
    ]


def to_dataframe(spark, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Disable AQE coalescing of small partitions so that groups span partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    "forward, strict, within",
    [(False, False, None), (False, True, 2), (True, False, 1), (True, True, None)],
)
def test_as_of_join_finds_nearest_event(spark, forward, strict, within):
    rows = make_skewed_rows(1)
    events = make_skewed_rows(2, 120)

    def find_nearest_id(row: dict) -> int | None:
        allowed_offsets = range(int(strict), 1000 if within is None else within + 1)
        candidates = [
            (event["number"], event["id"])
            for event in events
            if event["key"] == row["key"]
            and (event["number"] - row["number"]) * (1 if forward else -1)
            in allowed_offsets
        ]
        return (min if forward else max)(candidates)[1] if candidates else None

    left, right = (
        to_dataframe(spark, side).select(
            "key", "id", F.timestamp_seconds("number").alias("time")
        )
        for side in (rows, events)
    )
    joined = as_of_join(left, right, ["key"], "time", "time", forward, strict, within)
    assert values(joined, "id", "match.id") == [
        (row["id"], find_nearest_id(row)) for row in rows
    ]


@pytest.mark.parametrize("within", [1, 3, 10])
def test_bucketed_as_of_join_matches_across_bucket_boundaries(spark, within):
    left, right = (
        to_dataframe(spark, side).select(
            "key", "id", F.timestamp_seconds("number").alias("time")
        )
        for side in (make_skewed_rows(1), make_skewed_rows(2, 60))
    )
    expected = as_of_join(
        left, right, ["key"], "time", "time", True, within_seconds=within
    )
    actual = bucketed_as_of_join(left, right, ["key"], "time", "time", within)
    assert values(actual, "id", "match.id") == values(expected, "id", "match.id")


def test_quantiles_are_exact(spark):
    rows = make_skewed_rows(3) + [
        dict(id=-1, key="single", number=5),
        dict(id=-2, key="void", number=None),
    ]
    ranked = quantiles.ranked_values(to_dataframe(spark, rows), ["key"], "number")
    actual = ranked.groupBy("key").agg(
        quantiles.interpolated_percentile("number", 90),
        quantiles.nearest_rank("number", 50),
    )
    assert values(actual, "key") == ["hot", "only-3", "single", "warm"]
    for key, interpolated, nearest in actual.collect():
        numbers = [row["number"] for row in rows if row["key"] == key]
        assert interpolated == pytest.approx(np.percentile(numbers, 90))
        assert nearest == np.percentile(numbers, 50, method="inverted_cdf")


def test_gaps_ignore_duplicates_and_page_boundaries(spark):
    max_long = 2**63 - 1
    numbers = [3, 3, 4, 7, *range(65_530, 65_540), max_long - 1, max_long, max_long]
    df = to_dataframe(
        spark, [dict(key="a", number=n) for n in numbers] + [dict(key="b", number=5)]
    )
    gaps = gaps_between(consecutive_runs(df, ["key"], "number", size=F.lit(1)), ["key"])
    assert values(gaps, "first_missing", "last_missing") == [
        (5, 6),
        (8, 65_529),
        (65_540, max_long - 2),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_preserves_join_results(spark, as_if_large, how):
    left = Saved(
        to_dataframe(
            spark, make_skewed_rows(4) + [dict(id=-1, key=None, number=0)] * 40
        )
    )
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("warm", 3)], ["key", "tag"])
    assert skew.find_hot_keys(left, "key")
    assert_same_rows(
        skew.skew_aware_join(left, right, "key", how=how),
        left.rows.join(right, "key", how),
    )


def test_hot_key_join_is_distributed_across_tasks(spark, as_if_large):
    left = Saved(to_dataframe(spark, make_skewed_rows(5, 2000)))
    right = to_dataframe(spark, [dict(key="hot")]).hint("merge")
    partition_sizes = values(
        skew.skew_aware_join(left, right, "key")
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_hot_key_count_scales_with_shuffle_partitions(spark, as_if_large):
    saved = Saved(spark.range(3000).selectExpr("id % 300 AS key"))
    assert skew.find_hot_keys(saved, "key") == {}
    with setting(spark, "spark.sql.shuffle.partitions", "2000"):
        assert len(skew.find_hot_keys(saved, "key")) == 300


def test_group_totals_are_joined_to_every_row(spark):
    df = to_dataframe(spark, make_skewed_rows(6))
    actual = skew.with_group_totals(Saved(df), "key", whole=F.sum("number"))
    totals = df.groupBy("key").agg(F.sum("number").alias("whole"))
    assert_same_rows(actual, df.join(totals, "key"))


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_directory(saved: Saved) -> Path:
        return Path(urlparse(saved.rows.inputFiles()[0]).path).parent

    outer = Saved(spark.range(3), total=F.sum("id"))
    with scratch_scope():
        inner_dir = get_directory(Saved(outer.rows))
    assert (outer.count, outer.measures) == (3, {"total": 3})
    assert get_directory(outer).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert get_directory(outer).exists() and not inner_dir.exists()


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(mock_spark, "step")
