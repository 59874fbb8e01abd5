"""Tests for the quality ledger, filtering policies and rule ablations."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainloom.llm.quality_rules import (
    BASE_POLICY,
    STANDARD_POLICY,
    STRICT_POLICY,
    QualityLedger,
    compute_text_metrics,
    rule_mask,
)
from chainloom.llm.queries import quality_verdicts
from tests.llm.corpus import documents, generate_text
from tests.rows import values

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def generate_sentence(seed: int, num_words: int = 30) -> str:
    return " ".join(
        generate_text(seed, num_words)
        .translate(str.maketrans("0123456789", "ghijklmnop"))
        .split()
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(["a ", "a a a ", "é#", "\n", "\r\n", "\x85", "🙂<"]),
        max_size=50,
    )
)
def test_text_metrics_match_brute_force(parts):
    text = "".join(parts)
    words = WORD.findall(text)
    lines = text.split("\n")
    ngrams = [words[i : i + 8] for i in range(len(words) - 7)]
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for n in range(8)
    }
    num_duplicate_lines = sum(
        bool(WORD.search(line)) and line in lines[:n] for n, line in enumerate(lines)
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    expected = (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
    )
    assert compute_text_metrics(text.encode())[:5] == expected


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory) -> QualityLedger:
    rows = [
        (1, f"{generate_sentence(1, 20_000)}."),
        (2, generate_sentence(2)),
        (3, generate_sentence(3).upper()),
        (4, f"{generate_sentence(4)} ####."),
        (5, f"{generate_sentence(5)}.\n" * 3),
        *[(None, None)] * 2,
    ]
    path = str(tmp_path_factory.mktemp("ledger") / "rows")
    QualityLedger.record(documents(spark, rows), path)
    return QualityLedger(spark, path)


def test_policies_are_applied_to_stored_bitmasks(ledger):
    assert values(ledger.verdicts(), "doc_id", "failed_rules") == [
        *[(None, "too_few_words")] * 2,
        (1, ""),
        (2, "unfinished_lines"),
        (3, "shouting,unfinished_lines"),
        (4, "symbols"),
        (5, "repeated_windows,duplicate_lines"),
    ]
    for policy, expected_ids in (
        (BASE_POLICY, [1, 2, 3, 4]),
        (STANDARD_POLICY, [1, 2]),
        (STRICT_POLICY, [1]),
    ):
        assert values(ledger.verdicts(policy).where("kept"), "doc_id") == expected_ids
    transitions = values(
        ledger.compare(STANDARD_POLICY, STRICT_POLICY),
        "kept_before",
        "kept_after",
        "documents",
    )
    assert transitions == [(False, False, 5), (True, False, 1), (True, True, 1)]


def test_ablation_counts_documents_rejected_by_single_rule(ledger):
    failed_rules = ledger.ablation().where("failing_documents > 0")
    assert values(
        failed_rules, "rule", "failing_documents", "regained_documents", "always_with"
    ) == [
        ("duplicate_lines", 1, 0, rule_mask(["repeated_windows"])),
        ("repeated_windows", 1, 0, rule_mask(["duplicate_lines"])),
        ("shouting", 1, 1, rule_mask(["unfinished_lines"])),
        ("symbols", 1, 1, 0),
        ("too_few_words", 2, 2, 0),
        ("unfinished_lines", 2, 1, 0),
    ]


def test_standard_policy_agrees_with_labels(spark, samples):
    labels = spark.read.parquet(f"{samples}/labels.parquet")
    joined_df = (
        quality_verdicts(spark, samples).where("NOT base_failed").join(labels, "doc_id")
    )
    pass_rates = (
        joined_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    low_quality_rate, high_quality_rate = (
        rate for _, rate in sorted(pass_rates.collect())
    )
    assert low_quality_rate < 0.2 and high_quality_rate > 0.98
