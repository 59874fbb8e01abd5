"""Tests for table rebuilds, partition swaps, failure recovery and reopening in a new catalog."""

from contextlib import suppress
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from chainloom.sources.sinks import Batch
from chainloom.sources.transaction_table import TransactionTable
from chainloom.sources.warehouse import Table, Warehouse
from tests.compare import assert_same_rows
from tests.rows import table, transaction, values

COLUMNS = "id bigint, part string"


@pytest.fixture
def numbers(spark, warehouse) -> Table:
    numbers_table = Table(warehouse, "numbers", COLUMNS, ["part"])
    numbers_table.rebuild(
        spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], COLUMNS)
    )
    return numbers_table


def test_rebuild_drops_stale_partitions_but_keeps_files(numbers, warehouse):
    old_files = numbers.read().inputFiles()
    numbers.rebuild(numbers.read().where("part = 'a'"))
    assert values(numbers.read(), "id", "part") == [(1, "a")]
    (superseded,) = warehouse.superseded_folders()
    for path in (Path(urlparse(file).path) for file in old_files):
        assert path.exists() and path.is_relative_to(urlparse(superseded).path)


def test_failed_rebuild_leaves_table_unchanged(numbers):
    failing_df = numbers.read().where(
        F.assert_true(F.col("id") < 3, "lost task").isNull()
    )
    with pytest.raises(Exception, match="lost task"):
        numbers.rebuild(failing_df)
    assert values(numbers.read(), "id") == [1, 2, 3]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_table_stays_readable_when_any_swap_step_fails(spark, warehouse, partition_by):
    def rebuild(version: int) -> None:
        df = spark.sql(f"SELECT {version}L AS id, explode(array('a', 'b')) AS part")
        Table(warehouse, "swapped", COLUMNS, partition_by).rebuild(df)

    def read_by_name() -> list[int]:
        spark.catalog.refreshTable(warehouse.name("swapped"))
        return values(spark.table(warehouse.name("swapped")), "id")

    def failing_sql(statement: str):
        if (
            statement.startswith(("ALTER", "CREATE", "DROP"))
            and next(ddl_counter) == attempt
        ):
            raise RuntimeError("staged crash")
        return original_sql(statement)

    rebuild(0)
    original_sql = spark.sql
    for attempt in count(1):
        ddl_counter = count(1)
        with pytest.MonkeyPatch.context() as patch, suppress(RuntimeError):
            patch.setattr(spark, "sql", failing_sql)
            rebuild(attempt)
            break
        assert read_by_name() in ([attempt - 1] * 2, [attempt] * 2)
        Table(warehouse, "swapped", COLUMNS, partition_by).open()
        assert read_by_name() == [attempt] * 2
    assert attempt > 2 and read_by_name() == [attempt] * 2


def test_reopened_table_keeps_replaced_partitions_and_appends(
    spark, numbers, warehouse
):
    numbers.replace_partitions(
        spark.createDataFrame([(4, "a")], COLUMNS), [["a"], ["b"]]
    )
    numbers.append(spark.createDataFrame([(5, "a"), (6, "d")], COLUMNS))
    other_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.database}_again")
    reopened = [
        Table(wh, "numbers", COLUMNS, ["part"]) for wh in (warehouse, other_warehouse)
    ]
    for tbl in (numbers, *reopened):
        assert values(tbl.read(), "id", "part") == [
            (3, "c"),
            (4, "a"),
            (5, "a"),
            (6, "d"),
        ]
    superseded = [path.split("/")[-2:] for path in warehouse.superseded_folders()]
    assert [(int(folder[:8]), part) for folder, part in superseded] == [
        (1, "part=a"),
        (1, "part=b"),
    ]


def test_append_uses_new_location_after_rebuild_by_another_catalog(
    spark, numbers, warehouse
):
    other_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.database}_again")
    rebuilt = Table(other_warehouse, "numbers", COLUMNS, ["part"])
    rebuilt.rebuild(rebuilt.read().where("part = 'a'"))
    numbers.append(spark.createDataFrame([(4, "a")], COLUMNS))
    assert values(rebuilt.read(), "id") == [1, 4]


def test_unpublished_directory_is_superseded_only_after_next_publish(
    numbers, warehouse
):
    unpublished_dir = numbers.prepare(numbers.read())
    assert warehouse.superseded_folders() == []
    numbers.rebuild(numbers.read())
    assert any(
        path.endswith(unpublished_dir) for path in warehouse.superseded_folders()
    )


def test_two_warehouses_cannot_share_table_name(spark, numbers, warehouse, tmp_path):
    other_warehouse = Warehouse(spark, tmp_path / "other", warehouse.database)
    with pytest.raises(ValueError, match="does not belong to"):
        Table(other_warehouse, "numbers", COLUMNS, ["part"]).read()


def test_rebuild_rejects_table_not_owned_by_warehouse(spark, warehouse):
    spark.range(1).write.saveAsTable(warehouse.name("foreign"))
    with pytest.raises(ValueError, match="does not belong to"):
        Table(warehouse, "foreign", "id bigint").rebuild(spark.range(5))
    spark.catalog.refreshTable(warehouse.name("foreign"))
    assert values(spark.table(warehouse.name("foreign")), "id") == [0]
    assert not list(Path(urlparse(warehouse.root).path, "foreign").glob("*/"))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_partitioning_preserves_arbitrary_chain_names(spark, warehouse, file_format):
    chains = [
        "base",
        "Base",
        "",
        "007",
        "a/b=c",
        "_other",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 400,
    ]
    df = table(
        spark, "raw_transactions", [transaction("a", chain=chain) for chain in chains]
    )
    raw = TransactionTable(warehouse, "raw", file_format, {"compression": "zstd"})
    raw.append_batch(df, Batch("load", 0))
    assert_same_rows(raw.transactions(), df)
    file_names = values(raw.read(), "_metadata.file_name")
    assert all(name.endswith(f".zstd.{file_format}") for name in file_names)


def test_retry_completes_partial_batch_idempotently(spark, warehouse):
    rows = [transaction(tx_hash) for tx_hash in "aaab"]
    raw = TransactionTable(warehouse, "raw")
    for batch_rows in (rows[:2], rows, rows):
        raw.append_batch(
            table(spark, "raw_transactions", batch_rows), Batch("load", 0, True)
        )
    assert values(raw.transactions(), "tx_hash") == list("aaab")


def test_append_ignores_uncommitted_output_from_killed_job(spark, numbers):
    location = Path(urlparse(numbers.read().inputFiles()[0]).path).parents[1]
    # Output from a completed task is staged here until the job commits.
    task_dir = (
        location / "_temporary" / "0" / "task_202403110000_0001_m_000000" / "part=a"
    )
    spark.range(9, 10).write.parquet(str(task_dir))
    numbers.append(spark.createDataFrame([(9, "a")], COLUMNS))
    assert values(numbers.read(), "id") == [1, 2, 3, 9]


def test_retry_recovers_partitions_missing_from_catalog(spark, warehouse):
    df = table(spark, "raw_transactions", [transaction("a")])
    raw = TransactionTable(warehouse, "raw")
    raw.append_batch(df, Batch("load", 0))
    partition = "PARTITION (chain='ethereum', block_date='2024-03-11')"
    spark.sql(f"ALTER TABLE {raw.stored_name} DROP {partition}")
    restarted = TransactionTable(warehouse, "raw")
    restarted.append_batch(df, Batch("load", 0, is_repeat=True))
    assert values(restarted.transactions(), "tx_hash") == ["a"]
