"""Tests for the merge, refresh, replay, compaction and backfill jobs, including reruns."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from chainloom.operators import key_filter, ranking, skew
from chainloom.plans.backfill import backfill_missing_blocks
from chainloom.plans.daily_marts import DailyMart
from chainloom.plans.gap_repair import close_block_gaps
from chainloom.plans.merge import (
    StagedMerge,
    merge_staged_increment,
    open_staged_table,
    refresh_daily_summary,
)
from chainloom.plans.raw_table import compact, open_raw_table, replay
from chainloom.plans.staging import store_staged, with_stored_staging
from chainloom.session import setting
from chainloom.sources.topics import LandedTopics
from chainloom.sources.transaction_table import (
    STAGED_TABLE,
    TransactionTable,
    to_stored,
)
from chainloom.sources.warehouse import Table
from chainloom.streaming.deduplicate import stream_staged_upsert
from tests.rows import (
    DAY,
    answer,
    block,
    entry,
    write_inputs,
    message,
    record,
    response,
    table,
    transaction,
    values,
)


def list_table_files(spark, table_name: str, condition: str = "true") -> set[str]:
    spark.catalog.refreshTable(table_name)
    return set(values(spark.table(table_name).where(condition), F.input_file_name()))


def fail(*_) -> None:
    raise RuntimeError("interrupted")


@pytest.fixture
def scans_of(spark, monkeypatch):
    """Return a function that lists a catalog table's file scans across all actions run so far."""
    scans = []

    def spy_on_action(cls: type, method_name: str) -> None:
        original_action = getattr(cls, method_name)

        def action_spy(target, *args):
            df = target._df if cls is DataFrameWriter else target
            plan = df._jdf.queryExecution().executedPlan().toString()
            scans.extend(line.partition("FileScan")[2] for line in plan.splitlines())
            return original_action(target, *args)

        monkeypatch.setattr(cls, method_name, action_spy)

    for method_name in ("save", "parquet", "insertInto"):
        spy_on_action(DataFrameWriter, method_name)
    for method_name in ("collect", "count"):
        spy_on_action(type(spark.range(0)), method_name)
    return lambda table_name: [scan for scan in scans if f".{table_name}_v" in scan]


@pytest.fixture
def arrivals(inbox) -> str:
    """Three daily partitions, plus messages that empty the second and leave the third unchanged."""
    existing = [
        transaction("kept"),
        transaction("moved", DAY),
        transaction("far", 5 * DAY),
    ]
    incoming = [
        record("moved", 10, chain="base"),
        record("new"),
        record("kept"),
        record("far", 6 * DAY),
    ]
    messages = [message(*args) for args in enumerate(incoming)]
    return write_inputs(inbox, raw_transactions=existing, topic_messages=messages)


MERGED = [
    ("far", "ethereum"),
    ("kept", "ethereum"),
    ("moved", "base"),
    ("new", "ethereum"),
]


def test_merge_is_idempotent(spark, arrivals, warehouse):
    merged_df = merge_staged_increment(spark, arrivals, warehouse)
    actions = dict(values(merged_df, "tx_hash", "merge_action"))
    assert actions == dict(far="kept", kept="kept", moved="updated", new="inserted")
    rerun_df = merge_staged_increment(spark, arrivals, warehouse)
    assert values(rerun_df, "tx_hash", "chain") == MERGED
    assert set(values(rerun_df, "merge_action")) == {"kept"}


@pytest.fixture
def crowded(arrivals) -> str:
    """Extend the table and messages of `arrivals` with a duplicate hash and many unique ones each."""
    existing = [transaction(f"old {n}", DAY) for n in range(40)]
    existing += [transaction("twice", DAY), transaction("twice", 2 * DAY)]
    incoming = [record(f"new {n}") for n in range(40)] + [
        record("resent", DAY),
        record("resent"),
    ]
    messages = [message(*args) for args in enumerate(incoming, 10)]
    return write_inputs(arrivals, raw_transactions=existing, topic_messages=messages)


def test_merge_ranks_only_rows_with_duplicate_hashes(spark, crowded, monkeypatch):
    original_top_per_group = ranking.top_per_group
    ranked_hashes = set()

    def top_per_group_spy(df, *args):
        ranked_hashes.update(values(df, "tx_hash"))
        return original_top_per_group(df, *args)

    monkeypatch.setattr(ranking, "top_per_group", top_per_group_spy)
    actions = values(merge_staged_increment(spark, crowded), "merge_action")
    assert actions == ["inserted"] * 42 + ["kept"] * 43 + ["updated"]
    assert ranked_hashes == {"twice", "resent", "moved", "kept", "far"}


def test_saturated_key_filter_does_not_change_merge_result(spark, crowded, monkeypatch):
    columns = "tx_hash", "chain", F.day("block_timestamp"), "merge_action"
    expected = values(merge_staged_increment(spark, crowded), *columns)
    monkeypatch.setattr(key_filter, "FILTER_WORDS", 1)
    monkeypatch.setattr(key_filter, "_bits", lambda key: F.lit(1))
    assert values(merge_staged_increment(spark, crowded), *columns) == expected


def test_concurrent_append_during_staging_creates_no_duplicates(
    spark, arrivals, warehouse, monkeypatch
):
    raw = open_raw_table(warehouse, arrivals)
    original_split = key_filter.KeyFilter.split

    def append_then_split(*args):
        raw.append(
            to_stored(table(spark, "raw_transactions", [transaction("kept", 2 * DAY)]))
        )
        return original_split(*args)

    monkeypatch.setattr(key_filter.KeyFilter, "split", append_then_split)
    staged = store_staged(warehouse, raw.transactions())
    assert values(staged.read(), "tx_hash") == ["far", "kept", "moved"]


def test_staging_scans_once_each_for_keys_unique_rows_and_duplicates(
    arrivals, warehouse, scans_of
):
    store_staged(warehouse, open_raw_table(warehouse, arrivals).transactions())
    assert ["input_data" in scan for scan in scans_of("raw_transactions")] == [
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("hashes", [[], ["a"], [None, None, "", "", "a"]])
def test_staging_handles_empty_input_and_null_or_empty_hashes(
    spark, inbox, warehouse, hashes
):
    write_inputs(inbox, raw_transactions=[transaction(tx_hash) for tx_hash in hashes])
    assert values(open_staged_table(warehouse, inbox).read(), "tx_hash") == [
        *dict.fromkeys(hashes)
    ]


def test_rewrite_scans_partitions_once_and_preserves_unmatched_rows(
    spark, warehouse, monkeypatch, scans_of
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", 1)
    monkeypatch.setattr(key_filter, "_bits", lambda key: F.lit(1))
    existing = [
        transaction(tx_hash, DAY)
        for tx_hash in (None, None, "moved", "tied", "twice", "twice")
    ]
    staged = TransactionTable(warehouse, STAGED_TABLE)
    staged.rebuild(to_stored(table(spark, "raw_transactions", existing)))
    incoming = [transaction("moved"), transaction("tied", DAY), transaction("new", DAY)]
    merge = StagedMerge(staged, table(spark, "raw_transactions", incoming))
    merge.apply()
    # One scan each for the existing hashes, their rows, and the rest of the rewritten partition.
    assert ["input_data" in scan for scan in scans_of(STAGED_TABLE)] == [
        False,
        True,
        True,
    ]
    assert values(staged.read(), "tx_hash", F.day("block_date"), merge.action()) == [
        *[(None, 12, "kept")] * 2,
        ("moved", 11, "updated"),
        ("new", 12, "inserted"),
        ("tied", 12, "kept"),
        *[("twice", 12, "kept")] * 2,
    ]


def test_interrupted_merge_completes_on_rerun(spark, arrivals, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="interrupted"
    ):
        patch.setattr(Table, "replace_partitions", fail)
        merge_staged_increment(spark, arrivals, warehouse)
    assert (
        values(merge_staged_increment(spark, arrivals, warehouse), "tx_hash", "chain")
        == MERGED
    )


def test_refresh_rewrites_only_affected_partitions(
    spark, arrivals, warehouse, as_if_large
):
    def refresh() -> list[tuple]:
        summary_df = refresh_daily_summary(spark, arrivals, warehouse)
        return values(
            summary_df, F.day("block_date"), "chain", "tx_count_before", "tx_count"
        )

    assert refresh() == [
        (11, "base", 0, 1),
        (11, "ethereum", 1, 2),
        (16, "ethereum", 1, 1),
    ]
    table_name = warehouse.name("daily_totals")
    first_day_filter = "block_date = '2024-03-11'"
    files_before = list_table_files(spark, table_name, first_day_filter)
    write_inputs(arrivals, topic_messages=[message(9, record("late", 5 * DAY))])
    assert refresh() == [
        (11, "base", 1, 1),
        (11, "ethereum", 2, 2),
        (16, "ethereum", 1, 2),
    ]
    assert list_table_files(spark, table_name, first_day_filter) == files_before


def test_refresh_copies_unchanged_rows_without_shuffle(spark, crowded, monkeypatch):
    original_save, plans = DataFrameWriter.save, []

    def save_spy(writer, path):
        if "/staged_transactions/" in path and path.endswith("parts"):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    summary_df = refresh_daily_summary(spark, crowded)
    counts = values(
        summary_df, F.day("block_date"), "chain", "tx_count_before", "tx_count"
    )
    assert counts == [
        (11, "base", 0, 1),
        (11, "ethereum", 1, 43),
        (12, "ethereum", 42, 41),
        (16, "ethereum", 1, 1),
    ]
    (plan,) = plans
    assert "Exchange" not in plan.partition("FileScan")[0]


def test_date_partitioned_raw_rows_are_staged_without_shuffle(
    spark, crowded, monkeypatch
):
    original_save, plans = DataFrameWriter.save, []

    def save_spy(writer, path):
        if "/staged_transactions/" in path and path.endswith("whole"):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    assert values(refresh_daily_summary(spark, crowded), "tx_count_before") == [
        0,
        1,
        1,
        42,
    ]
    (plan,) = plans
    assert "Exchange" not in plan.partition("FileScan")[0]


def test_hash_partitioned_raw_rows_are_staged_as_one_file_per_day(spark, warehouse):
    rows = [transaction(f"hash {n}", n % 2 * DAY) for n in range(80)]
    raw_df = table(spark, "raw_transactions", rows).repartition(8, "tx_hash")
    staged = store_staged(warehouse, raw_df)
    assert (
        staged.read().count() == 80 and len(list_table_files(spark, staged.name)) == 2
    )


def test_staged_files_use_zstd_unless_session_sets_codec(spark, warehouse):
    def stage_and_get_codecs() -> set[str]:
        staged = store_staged(
            warehouse, table(spark, "raw_transactions", [transaction("a")])
        )
        return {path.split(".")[-2] for path in staged.read().inputFiles()}

    assert stage_and_get_codecs() == {"zstd"}
    with setting(spark, "spark.sql.parquet.compression.codec", "gzip"):
        assert stage_and_get_codecs() == {"gz"}


def stage_for_marts(spark, data, warehouse) -> None:
    with_stored_staging(warehouse, data)


@pytest.mark.parametrize("step", [1, -1])
def test_staging_jobs_can_share_warehouse_in_any_order(
    spark, arrivals, warehouse, step
):
    jobs = [
        refresh_daily_summary,
        stream_staged_upsert,
        merge_staged_increment,
        stage_for_marts,
    ]
    for i, job in enumerate(jobs[::step]):
        write_inputs(
            arrivals, topic_messages=[message(10 + i, record(f"later {i}", 5 * DAY))]
        )
        job(spark, arrivals, warehouse)
    summary_df = refresh_daily_summary(spark, arrivals, warehouse)
    expected = [(11, "base", 1), (11, "ethereum", 2), (16, "ethereum", 5)]
    assert values(summary_df, F.day("block_date"), "chain", "tx_count") == expected
    assert stream_staged_upsert(spark, arrivals, warehouse).count() == 8


@pytest.mark.parametrize("stop_at", [(StagedMerge, "apply"), (DailyMart, "read")])
def test_gap_repair_resumes_and_moves_updated_row_across_partitions(
    spark, inbox, warehouse, monkeypatch, stop_at
):
    existing = [
        transaction("first", block_number=100),
        transaction("moved", DAY, block_number=104),
    ]
    responses = [
        answer(1, 101, block(entry("moved", 101), entry("recovered", 101))),
        answer(2, 102, block(entry("too slow", 102)), latency_ms=10_001),
    ]
    write_inputs(inbox, raw_transactions=existing, node_answers=responses)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="interrupted"
    ):
        patch.setattr(*stop_at, fail)
        close_block_gaps(spark, inbox, warehouse)
    mart_df = close_block_gaps(spark, inbox, warehouse)
    assert values(mart_df, F.day("block_date"), "tx_count", "recovered_count") == [
        (11, 3, 1)
    ]
    assert open_raw_table(warehouse, inbox).read().count() == 4


def test_gap_repair_avoids_redundant_scans(spark, inbox, warehouse, scans_of):
    existing = [
        transaction("first", block_number=100),
        transaction("last", DAY, block_number=102),
    ]
    write_inputs(
        inbox,
        raw_transactions=existing,
        node_answers=[answer(1, 101, block(entry("new", 101)))],
    )
    existing_df = table(spark, "raw_transactions", existing)
    TransactionTable(warehouse, STAGED_TABLE).rebuild(to_stored(existing_df))
    assert values(close_block_gaps(spark, inbox, warehouse), "recovered_count") == [
        0,
        1,
    ]
    # One scan each for the loaded blocks, only the appended rows, and the existing hashes.
    has_writer_filter = [
        "StringStartsWith(written_by" in scan for scan in scans_of("raw_transactions")
    ]
    assert has_writer_filter == [False, True, False]
    # One scan each for the mart before and after, and one for the merge's existing-hash lookup.
    assert len(scans_of(STAGED_TABLE)) == 3


@pytest.mark.parametrize("is_large", [False, True])
def test_recovered_rows_are_counted_once_under_staged_date_and_chain(
    spark, inbox, warehouse, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr(key_filter, "FILTER_WORDS", 1)
        monkeypatch.setattr(key_filter, "_bits", lambda key: F.lit(1))
    existing = [
        transaction(tx_hash, from_address=None) for tx_hash in ("old", "old", None)
    ]
    existing.append(transaction("last", DAY, block_number=102))
    entries = [
        entry(tx_hash, 101) for tx_hash in ("old", "twice", "twice", "sent", "", None)
    ]
    write_inputs(
        inbox, raw_transactions=existing, node_answers=[answer(1, 101, block(*entries))]
    )
    # Another job has staged two rows that are not in the raw table; one is an earlier duplicate.
    staged_only = [
        transaction(tx_hash, -DAY, chain="Odd/Chain")
        for tx_hash in ("sent", "unrelated")
    ]
    staged_df = table(spark, "raw_transactions", existing[1:] + staged_only)
    TransactionTable(warehouse, STAGED_TABLE).rebuild(to_stored(staged_df))
    mart_df = close_block_gaps(spark, inbox, warehouse)
    assert values(
        mart_df, F.day("block_date"), "chain", "tx_count", "recovered_count"
    ) == [
        (10, "Odd/Chain", 2, 1),
        (11, "ethereum", 4, 2),
        (12, "ethereum", 1, 0),
    ]


def test_replay_preserves_existing_files_and_resumes_by_name(
    spark, arrivals, warehouse
):
    raw = open_raw_table(warehouse, arrivals)
    files_before = list_table_files(spark, raw.name)
    for replay_name, expected_total in (("first", 7), ("first", 7), ("second", 11)):
        counts_df = replay(warehouse, raw, LandedTopics(arrivals), replay_name)
        assert counts_df.agg(F.sum("rows_added"), F.sum("rows_after")).first() == (
            4,
            expected_total,
        )
    assert files_before < list_table_files(spark, raw.name)


@pytest.fixture
def scattered(spark, inbox, warehouse):
    """A raw table with two daily partitions, containing the same three rows appended twice."""
    rows = [
        transaction("a", input_data=None),
        transaction("a", input_data=None, ingested_at=9),
    ]
    rows.append(transaction("b", DAY))
    raw = open_raw_table(warehouse, write_inputs(inbox, raw_transactions=rows))
    raw.append(to_stored(table(spark, "raw_transactions", rows)))
    return raw


def test_compaction_recovers_from_interruption_and_is_idempotent(
    spark, scattered, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="interrupted"
    ):
        patch.setattr(Table, "publish", fail)
        compact(scattered)
    assert values(compact(scattered), "rows_before", "rows_after") == [(2, 1), (4, 2)]
    assert values(compact(scattered), "rows_before", "rows_after") == [(1, 1), (2, 2)]
    assert len(list_table_files(spark, scattered.name)) == 2


def test_compacting_one_partition_leaves_others_unchanged(scattered):
    assert values(compact(scattered, ["2024-03-12"]), "rows_before", "rows_after") == [
        (2, 1)
    ]
    assert values(scattered.transactions(), "tx_hash") == list("aaaab")


def test_compaction_compares_only_duplicate_candidates(spark, scattered, monkeypatch):
    extra_rows = [transaction(f"single {n}") for n in range(40)] + [
        transaction("b", ingested_at=7)
    ]
    scattered.append(to_stored(table(spark, "raw_transactions", extra_rows)))
    df_class = type(spark.range(0))
    compared_hashes = []
    original_group_by = df_class.groupBy

    def group_by_spy(df, *columns):
        if "input_data" in map(str, columns):
            compared_hashes.extend(values(df, "tx_hash"))
        return original_group_by(df, *columns)

    monkeypatch.setattr(df_class, "groupBy", group_by_spy)
    assert values(compact(scattered), "rows_before", "rows_after") == [(2, 1), (45, 43)]
    assert compared_hashes == list("aaaabb")


def test_compaction_distinguishes_edge_case_duplicates_from_near_duplicates(
    spark, warehouse
):
    duplicates = [
        transaction(None, block_number=None, ingested_at=None),
        transaction("", chain="Odd/Chain", value_eth=float("nan")),
    ]
    first_batch = [
        transaction("zero", value_eth=0.0),
        transaction("near", input_data=None),
    ]
    second_batch = [
        transaction("zero", value_eth=-0.0),
        transaction("near", input_data=""),
    ]
    raw = TransactionTable(warehouse, "raw_transactions")
    for tag, rows in (("load:2", first_batch), ("load:1", second_batch)):
        batch_df = table(spark, "raw_transactions", duplicates + rows)
        raw.append(to_stored(batch_df.withColumn("written_by", F.lit(tag))))
    compact(raw)
    assert values(raw.transactions("written_by"), "tx_hash", "chain", "written_by") == [
        (None, "ethereum", "load:1"),
        ("", "Odd/Chain", "load:1"),
        ("near", "ethereum", "load:1"),
        ("near", "ethereum", "load:2"),
        ("zero", "ethereum", "load:1"),
    ]


def test_backfill_loads_each_missing_block_once(spark, inbox, warehouse):
    responses = [
        response(1, 100, block(entry("partly loaded"))),
        response(2, 101, block(entry("orphaned", 101)), second=1),
        response(3, 101, block(entry("final", 101), entry(None, 101)), second=2),
        response(4, 101, None, second=3),
        response(5, 102, block(entry("misnumbered", 0))),
    ]
    write_inputs(
        inbox, raw_transactions=[transaction("loaded")], block_responses=responses
    )
    appended_df = backfill_missing_blocks(spark, inbox, warehouse)
    assert values(appended_df, "tx_hash") == ["final", "misnumbered"]
    assert backfill_missing_blocks(spark, inbox, warehouse).isEmpty()
    assert open_raw_table(warehouse, inbox).read().count() == 3
