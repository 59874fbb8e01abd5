"""Tests for exact deduplication and the digest index that persists across batches."""

import pyarrow.parquet as pq

from chainloom.llm.definitions import EXACT_DUPLICATE_GROUPS_SQL
from chainloom.llm.exact_dedup import DigestIndex, find_exact_duplicates
from chainloom.llm.queries import exact_duplicate_groups
from chainloom.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, run_sql, documents_with_invalid_ids
from tests.rows import values


def test_groups_match_reference_sql(spark, corpus, as_if_large):
    expected = run_sql(EXACT_DUPLICATE_GROUPS_SQL, corpus)
    assert_same_rows(exact_duplicate_groups(spark, corpus), expected)


def test_index_persists_across_catalogs_and_reruns_are_idempotent(spark, warehouse):
    find_exact_duplicates(
        documents(spark, [(5, "a b"), (6, "c")]), DigestIndex(warehouse, "x", 2)
    )
    index = DigestIndex(
        Warehouse(spark, warehouse.root, f"{warehouse.database}_again"), "x", 7
    )
    next_batch = documents(spark, [(1, "a\n\tb"), (2, "a b "), (3, "a b\n")])
    for _ in range(2):
        actual = values(
            find_exact_duplicates(next_batch, index), "doc_id", "keep_id", "kept"
        )
        assert actual == [(1, 5, False), (2, 2, True), (3, 2, False)]
    assert values(index.read(), "keep_id") == [2, 5, 6]


def test_index_is_sorted_and_not_shuffled_in_join(spark, warehouse):
    index = DigestIndex(warehouse, buckets=2)
    batch_df = spark.range(50).selectExpr(
        "unhex(sha2(string(id), 256)) AS digest", "id AS doc_id"
    )
    index.add(batch_df)
    stored = [
        pq.read_table(file)["digest"].to_pylist() for file in index.read().inputFiles()
    ]
    assert len(stored) == 2 and all(digests == sorted(digests) for digests in stored)
    plan = (
        index.merge(batch_df, "left_anti")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_handles_duplicate_rows_and_null_ids(spark, warehouse):
    groups = find_exact_duplicates(
        documents(spark, documents_with_invalid_ids()), DigestIndex(warehouse)
    )
    assert values(groups, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 2, True),
        (1, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 2, False),
    ]
