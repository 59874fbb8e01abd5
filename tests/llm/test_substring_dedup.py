"""Tests comparing substring deduplication with reference SQL and brute-force results."""

from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainloom.llm import queries
from chainloom.llm.definitions import REPEATED_PASSAGES_SQL
from chainloom.llm.passages import find_shared_passages
from chainloom.llm.substring_dedup import remove_repeated_passages, apply_cleaned_text
from chainloom.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    generate_text,
    run_sql,
    documents_with_invalid_ids,
)
from tests.rows import values


@settings(max_examples=300)
@given(st.lists(st.text("abc", max_size=14), max_size=5))
def test_automaton_returns_longest_matching_suffix_lengths(passages):
    def get_match_length(prefix: str, indexed_texts: list[str]) -> int:
        suffixes = (prefix[start:] for start in range(len(prefix)))
        return max(
            (len(s) for s in suffixes if any(s in text for text in indexed_texts)),
            default=0,
        )

    automaton = SuffixAutomaton()
    for i, passage in enumerate(passages):
        previous, prefixes = passages[:i], [
            passage[: n + 1] for n in range(len(passage))
        ]
        assert automaton.match(passage) == [
            get_match_length(p, previous) for p in prefixes
        ]
        assert automaton.add(passage) == [
            get_match_length(p, [*previous, p[:-1]]) for p in prefixes
        ]


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        dict(broadcast_bytes=0, lane_words=900),
        dict(broadcast_bytes=3000, lane_words=300),
    ],
)
def test_matches_reference_sql_regardless_of_partitioning(
    spark, corpus, monkeypatch, sizes
):
    configured_dedup = partial(remove_repeated_passages, **sizes)
    monkeypatch.setattr(queries, "remove_repeated_passages", configured_dedup)
    expected = run_sql(REPEATED_PASSAGES_SQL, corpus)
    assert_same_rows(queries.repeated_passage_report(spark, corpus), expected)


def test_removes_maximal_spans_and_preserves_whitespace(spark, as_if_large):
    rows = [
        (1, "a b c d\te"),
        (2, " x\na b c  d\ny\tz c d e\n"),
        (3, "q q q q"),
        (4, "A b c"),
    ]
    cleaned = remove_repeated_passages(
        documents(spark, [*rows, (5, None)]), min_words=3
    )
    assert values(cleaned, "document.doc_id", "kept_text", "spans", "n_removed") == [
        (1, "a b c d\te", [], 0),
        (2, " x\ny\tz", [(1, 5), (7, 10)], 7),
        (3, "q", [(1, 4)], 3),
        (4, "A b c", [], 0),
        (5, None, [], 0),
    ]


def test_drops_fully_duplicated_documents_and_evaluates_udf_once(spark):
    docs = documents(spark, [(1, "a b"), (2, "a b"), (3, "a b c"), (4, None)])
    remaining = apply_cleaned_text(remove_repeated_passages(docs, min_words=2))
    assert (
        remaining._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert values(remaining, "doc_id", "text") == [(1, "a b"), (3, "c"), (4, None)]


def test_handles_duplicate_rows_and_null_ids(spark):
    cleaned = remove_repeated_passages(documents(spark, documents_with_invalid_ids()))
    expected = [(None, 0), (None, 0), (None, 40), (1, 0), (1, 0), (1, 0), (2, 40)]
    assert values(cleaned, "document.doc_id", "n_removed") == expected


def test_rows_with_null_ids_are_not_grouped_together(spark):
    rows = [
        (None, f"{generate_text(seed, 2 * seed)} {generate_text(0, 20)}")
        for seed in range(1, 101)
    ]
    passages = find_shared_passages(documents(spark, rows), window=20).rows
    assert passages.select("rank").distinct().count() == 100
    assert sum(values(passages, "windows")) < 100 * 20
