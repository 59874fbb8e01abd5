"""Heuristic quality filtering backed by a ledger, so the corpus is scanned only once.

The ledger stores each document's text metrics and a bitmask of the rules it fails. Policies are
masks over those bits, so evaluating another policy or running a rule ablation only reads the
ledger.
"""

import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.llm.documents import doc_id, text_bytes, text_key
from chainloom.llm.tasks import map_rows
from chainloom.llm.words import WHITESPACE

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
BULLETS = tuple(mark.encode() for mark in "-*•‣◦▪")
ELLIPSES = (b"...", "…".encode())
SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\"'”»。！？")

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())

# Failure condition per rule. A rule's position is its bit index in stored ledgers, so add new
# rules at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "broken_encoding": "100 * n_replacement_chars > word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
}


class TextMetrics(NamedTuple):
    """Counts for one text. Characters are code points, and blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    # Every non-ASCII character counts as a letter.
    n_letters: int
    n_capitals: int
    n_replacement_chars: int
    n_lines: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_finished_lines: int


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams, including their first occurrences."""

    def iter_ngrams() -> Iterator[tuple]:
        return zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW)))

    # Prefilter by hash so that only the few candidate n-grams are stored and compared.
    hashes = list(map(hash, iter_ngrams()))
    if len(set(hashes)) == len(hashes):
        return 0
    dup_hashes = {value for value, count in Counter(hashes).items() if count > 1}
    counts = Counter(
        ngram for ngram, value in zip(iter_ngrams(), hashes) if value in dup_hashes
    )
    n_covered = prev_end = 0
    for end, ngram in enumerate(iter_ngrams(), REPEAT_WINDOW):
        if counts.get(ngram, 0) > 1:
            n_covered = n_covered + min(REPEAT_WINDOW, end - prev_end)
            prev_end = end
    return n_covered


def compute_text_metrics(text: bytes) -> TextMetrics:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    trimmed = [line.strip() for line in lines]
    # Keep one byte per non-whitespace character.
    characters = text.translate(None, WHITESPACE + _CONTINUATION_BYTES)

    def count_chars(charset: bytes) -> int:
        return len(characters) - len(characters.translate(None, charset))

    return TextMetrics(
        n_words=len(words),
        word_chars=len(characters),
        n_symbols=count_chars(SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_letters=len(characters) - count_chars(_ASCII_NON_LETTERS),
        n_capitals=count_chars(string.ascii_uppercase.encode()),
        n_replacement_chars=text.count("\N{REPLACEMENT CHARACTER}".encode()),
        n_lines=len(lines),
        n_bullet_lines=sum(line.startswith(BULLETS) for line in trimmed),
        n_ellipsis_lines=sum(line.endswith(ELLIPSES) for line in trimmed),
        n_finished_lines=sum(line.endswith(SENTENCE_ENDS) for line in trimmed),
    )


def rule_mask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Keeps a document that fails no `fatal` rule and at most `tolerated` of the `warnings`."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        n_warnings = F.bit_count(failures.bitwiseAND(rule_mask(self.warnings)))
        return (failures.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_windows"))
STANDARD_POLICY = Policy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "duplicate_lines",
        "symbols",
        "few_letters",
        "broken_encoding",
    ),
    warnings=(
        "short_words",
        "long_words",
        "shouting",
        "bullet_lines",
        "ellipsis_lines",
        "unfinished_lines",
    ),
    tolerated=1,
)
STRICT_POLICY = Policy(3, fatal=STANDARD_POLICY.fatal + STANDARD_POLICY.warnings)
POLICIES = {
    policy.version: policy for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
}


class QualityLedger:
    """Parquet-backed `rows` of `doc_id`, `text_key`, `TextMetrics` and the `failures` bitmask."""

    def __init__(self, spark: SparkSession, path: str):
        self.rows = spark.read.parquet(path)

    @classmethod
    def record(cls, docs: DataFrame, path: str) -> "QualityLedger":
        """Evaluate every rule on every row and write the ledger to a new directory at `path`.

        Null text is treated as empty and fails only `too_few_words`. Duplicate rows and rows
        with a null id are recorded like any other.
        """

        def measure_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
            return ((*key, *compute_text_metrics(text)) for *key, text in rows)

        columns = ["doc_id", "text_key", *TextMetrics._fields]
        texts = docs.select(doc_id(), text_key(), text_bytes())
        metrics = map_rows(
            texts, measure_texts, ", ".join(f"{name} bigint" for name in columns)
        )
        bits = (
            F.expr(expr).cast("bigint") * rule_mask([rule])
            for rule, expr in RULES.items()
        )
        failures = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        metrics.withColumn("failures", failures).write.parquet(path)
        return cls(docs.sparkSession, path)

    def verdicts(self, policy: Policy = STANDARD_POLICY) -> DataFrame:
        """Return the ledger with `kept`, `policy_version` and comma-separated `failed_rules`."""
        failed = F.filter(
            F.lit(list(RULES)), lambda _, bit: F.bit_get("failures", bit) == 1
        )
        return self.rows.select(
            "*",
            policy.keeps(F.col("failures")).alias("kept"),
            F.lit(policy.version).alias("policy_version"),
            F.array_join(failed, ",").alias("failed_rules"),
        )

    def _patterns(self) -> DataFrame:
        """Count documents and words for each distinct failure bitmask."""
        return self.rows.groupBy("failures").agg(
            F.count("*").alias("documents"), F.sum("n_words").alias("words")
        )

    def ablation(self, policy: Policy = STANDARD_POLICY) -> DataFrame:
        """Count each rule's failures, and the documents and words `policy` recovers without it.

        `always_with` is the bitmask of the other rules that every failing document also fails.
        """
        failures = F.col("failures")
        rule_bit = F.expr("shiftleft(1L, bit)")
        other_failures = failures.bitwiseAND(F.bitwise_not(rule_bit))
        fails_rule = other_failures != failures
        is_regained = policy.keeps(other_failures) & ~policy.keeps(failures)

        def sum_if(column: str, condition: Column) -> Column:
            return F.sum(F.when(condition, F.col(column)).otherwise(0))

        return (
            self._patterns()
            .select("*", F.posexplode(F.lit(list(RULES))).alias("bit", "rule"))
            .groupBy("bit", "rule")
            .agg(
                sum_if("documents", fails_rule).alias("failing_documents"),
                sum_if("documents", is_regained).alias("regained_documents"),
                sum_if("words", is_regained).alias("regained_words"),
                F.bit_and(F.when(fails_rule, other_failures)).alias("always_with"),
            )
        )

    def compare(self, old: Policy, new: Policy) -> DataFrame:
        """Count documents and words by `kept_before` and `kept_after`, OR-ing their `failures`."""
        failures = F.col("failures")
        verdicts = old.keeps(failures).alias("kept_before"), new.keeps(failures).alias(
            "kept_after"
        )
        totals = (F.sum(name).alias(name) for name in ("documents", "words"))
        groups = self._patterns().groupBy(*verdicts)
        return groups.agg(*totals, F.bit_or(failures).alias("failures"))
