"""Licence detection with a positional inverted index of rare words, using built-in Spark functions.

A first pass computes the inverse document frequency (IDF) of every template word. Each template is
indexed by the highest-IDF words of its leading key phrase, along with their positions. Document
words are looked up in the index, and each posting gives a candidate start position for a template.
Intersecting these positions leaves few candidates, with no false negatives. Candidates are verified
against their key phrases and scored by the IDF of the matched words. Text is never shuffled.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.llm.documents import doc_id, text_bytes
from chainloom.llm.license_templates import TEMPLATES, Template

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Number of words per template whose posting lists are intersected.
RARE_WORDS = 3

_POSITIONED_WORDS_SCHEMA = "array<struct<word: string, at: int, weight: double>>"
_ENTRY_SCHEMA = f"struct<label: string, confidence: double, words: {_POSITIONED_WORDS_SCHEMA}, phrases: array<{_POSITIONED_WORDS_SCHEMA}>>"


def _split_words() -> Column:
    lowercased = F.translate(
        text_bytes().cast("string"), ascii_uppercase, ascii_lowercase
    )
    return F.array_remove(F.split(lowercased, SEPARATORS), "")


def _nested_literal(value: object, sql_type: str) -> Column:
    """Build a nested literal that Spark parses once during query planning."""
    return F.parse_json(F.lit(json.dumps(value))).cast(sql_type)


def _split_sections(template: Template) -> list[list[str]]:
    """Split a template on brackets and tokenize it. Odd-indexed sections are key phrases."""
    sections = re.split(r"[\[\]]", template.text.encode().lower().decode())
    tokenized = [
        list(filter(None, re.split(SEPARATORS, section))) for section in sections
    ]
    if len(tokenized) < 3 or not all(tokenized[1::2]):
        raise ValueError(f"a template of {template.label} lacks a key phrase")
    return tokenized


def _compute_idf(docs: DataFrame, templates: Sequence[Template]) -> dict[str, float]:
    """Compute the IDF of each template word over all documents and the templates themselves."""
    # The empty string is added to every text as a sentinel, so its frequency is the text count.
    frequencies = Counter(
        word
        for template in templates
        for word in {"", *sum(_split_sections(template), [])}
    )
    matched_words = F.array_distinct(
        F.filter(_split_words(), lambda word: word.isin(sorted(frequencies)))
    )
    words_df = docs.select(F.explode(F.array_append(matched_words, "")).alias("word"))
    frequencies.update(dict(words_df.groupBy("word").count().collect()))
    return {
        word: math.log1p(frequencies[""] / count) for word, count in frequencies.items()
    }


def _build_entry(template: Template, idf: dict[str, float]) -> dict:
    """Build a template's entry, with word offsets from the start of its leading key phrase."""
    sections = _split_sections(template)
    section_terms = []
    offset = -len(sections[0])
    for section in sections:
        section_terms.append(
            [
                {"word": w, "at": i, "weight": idf[w]}
                for i, w in enumerate(section, offset)
            ]
        )
        offset += len(section)
    return {
        **template._asdict(),
        "words": sum(section_terms, []),
        "phrases": section_terms[1::2],
    }


def _build_postings(entries: list[dict]) -> list[dict[str, list[int]]]:
    """Build one inverted index for the templates' rarest words, one for the second rarest, etc.

    A candidate is encoded as `start * len(entries) + template_id`. Adding a posting to
    `position * len(entries)` gives the encoded candidate.
    """
    indexes = [defaultdict(list) for _ in range(RARE_WORDS)]
    for template_id, entry in enumerate(entries):
        rarest_terms = sorted(entry["phrases"][0], key=lambda term: -term["weight"])
        for index, term in zip(indexes, rarest_terms * RARE_WORDS):
            index[term["word"]].append(template_id - term["at"] * len(entries))
    return indexes


def _exists_within_slack(slack: int, predicate: Callable[[Column], Column]) -> Column:
    return F.exists(F.lit(sorted(range(-slack, slack + 1), key=abs)), predicate)


def _verify_candidate(candidate: Column, slack: int) -> Column:
    """Return the match for a (start, template, entry) struct, or null if a key phrase is missing."""
    entry = candidate.entry

    def term_matches(term: Column, shift: Column | int) -> Column:
        return F.get("words", candidate.start + term.at + shift).eqNullSafe(term.word)

    def phrase_matches(phrase: Column, shift: Column | int) -> Column:
        return F.forall(phrase, lambda term: term_matches(term, shift))

    def sum_weights(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term.weight)

    has_phrases = phrase_matches(entry.phrases[0], 0) & F.forall(
        entry.phrases,
        lambda phrase: _exists_within_slack(
            slack, lambda shift: phrase_matches(phrase, shift)
        ),
    )
    matched_terms = F.filter(
        entry.words,
        lambda term: _exists_within_slack(
            slack, lambda shift: term_matches(term, shift)
        ),
    )
    match = F.struct(
        candidate.start.cast("bigint").alias("start"),
        candidate.template.alias("template"),
        entry.label.alias("label"),
        (sum_weights(matched_terms) / sum_weights(entry.words)).alias("coverage"),
        entry.confidence.alias("confidence"),
    )
    return F.when(has_phrases, match)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
    slack: int = 6,
) -> DataFrame:
    """Return `doc_id`, `n_words`, licence `matches`, `labels` and `score` for each row of `docs`.

    A template matches wherever its leading key phrase occurs, provided its other key phrases and
    at least `min_coverage` of its words, weighted by IDF, are within `slack` words of their expected
    positions. Each match holds the leading phrase's `start`, the `template` index, `label`,
    `coverage` and `confidence`. `score` is the maximum of `coverage * confidence` over all matches.
    ASCII case and punctuation are ignored.

    Null and empty texts have no matches and score 0. Overlapping matches, duplicate rows and rows
    without an id are all retained.
    """
    idf = _compute_idf(docs, templates)
    entries = [_build_entry(template, idf) for template in templates]
    indexes = _build_postings(entries)
    indexed_words = sorted({word for index in indexes for word in index})

    def find_candidates(index: dict[str, list[int]]) -> Column:
        postings = _nested_literal(index, "map<string, array<bigint>>")

        def find_candidates_at(pos: Column) -> Column:
            posting_list = F.try_element_at(postings, F.get("words", pos))
            return F.transform(
                posting_list,
                lambda posting: pos.cast("bigint") * len(entries) + posting,
            )

        return F.flatten(F.array_compact(F.transform("hits", find_candidates_at)))

    def decode_candidate(encoded: Column) -> Column:
        template_id = F.pmod(encoded, len(entries)).cast("int")
        return F.struct(
            ((encoded - template_id) / len(entries)).cast("int").alias("start"),
            template_id.alias("template"),
            _nested_literal(entries, f"array<{_ENTRY_SCHEMA}>")[template_id].alias(
                "entry"
            ),
        )

    hits = F.array_compact(
        F.transform("words", lambda word, pos: F.when(word.isin(indexed_words), pos))
    )
    candidates = F.transform(
        reduce(F.array_intersect, map(find_candidates, indexes)), decode_candidate
    )
    verified = F.transform(
        candidates, lambda candidate: _verify_candidate(candidate, slack)
    )
    matches = F.sort_array(
        F.filter(verified, lambda match: match.coverage >= min_coverage)
    )
    scores = F.transform("matches", lambda match: match.coverage * match.confidence)
    return (
        docs.select(doc_id(), _split_words().alias("words"))
        .withColumn("hits", hits)
        .select(
            "doc_id",
            F.size("words").cast("bigint").alias("n_words"),
            matches.alias("matches"),
        )
        .withColumn("labels", F.sort_array(F.array_distinct("matches.label")))
        .withColumn("score", F.coalesce(F.array_max(scores), F.lit(0.0)))
    )
