"""Tests that retrieval packing emits each token once, fills sequences and groups related texts."""

import math
import tracemalloc
import weakref
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from chainloom.llm import packing
from chainloom.llm.packing import (
    CorpusStatistics,
    ShardIndex,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpus import (
    documents,
    mixed_documents,
    generate_text,
    documents_with_invalid_ids,
)
from tests.rows import values


def sequence_lengths(pieces: list) -> Counter:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == lengths[piece.sequence_id]
            and len(piece.ids) == 4 * piece.length > 0
        )
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_tokens_are_packed_exactly_once_into_full_sequences(
    spark, tokenizer_file, library_ids
):
    docs = documents(spark, mixed_documents())
    pieces, repartitioned_pieces = (
        sorted(pack_documents(df, tokenizer_file, 0, shard_bytes=40_000).collect())
        for df in (docs, docs.repartition(3))
    )
    assert pieces == repartitioned_pieces
    expected = {doc_id: [*library_ids(text), 0] for doc_id, text in mixed_documents()}
    ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids[piece.doc_id])
        assert piece.doc_tokens == len(expected[piece.doc_id])
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids == expected
    lengths = sequence_lengths(pieces)
    assert (
        len({sequence_id >> 32 for sequence_id in lengths}) > 2
        and max(lengths.values()) == 1024
    )
    assert all(
        size == 1024 or sequence_id + 1 not in lengths
        for sequence_id, size in lengths.items()
    )


def test_shard_index_computes_bm25_with_global_statistics(spark):
    texts = [generate_text(seed, 10 + seed, vocabulary=800) for seed in range(90)]
    term_counts = [Counter(text.split()) for text in texts]
    avg_length = np.mean([counts.total() for counts in term_counts])

    def compute_bm25(term: str, counts: Counter) -> float:
        doc_freq = sum(term in doc_counts for doc_counts in term_counts)
        saturated_tf = (
            counts[term]
            * 2.2
            / (counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / avg_length))
        )
        return (
            math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
            * saturated_tf
        )

    statistics = CorpusStatistics.of(documents(spark, list(enumerate(texts))))
    index = ShardIndex([text.encode() for text in texts[:70]], statistics)
    expected = [
        sum(compute_bm25(term, counts) for term in term_counts[60])
        for counts in term_counts[:70]
    ]
    assert index.scores(60) == pytest.approx(expected, rel=1e-5)


def test_documents_on_same_topic_are_packed_together(spark, tokenizer_file):
    rows = [
        (n, generate_text(n, 12, vocabulary=9).replace("w", "xyz"[n % 3]))
        for n in range(30)
    ]
    pieces = pack_documents(documents(spark, rows), tokenizer_file, 0, window=64)
    topics = [
        doc_id % 3 for *_, doc_id in values(pieces, "sequence_id", "offset", "doc_id")
    ]
    assert np.count_nonzero(np.diff(topics)) == 2


def test_large_duplicate_group_is_distributed_across_shards(spark, tokenizer_file):
    duplicates = documents(spark, [(n, "the same text") for n in range(400)])
    pieces = pack_documents(duplicates, tokenizer_file, 0, shard_bytes=21_000)
    sizes = Counter(sequence_id >> 32 for sequence_id in values(pieces, "sequence_id"))
    assert len(sizes) == 10 and max(sizes.values()) < 70


def test_duplicate_rows_and_null_ids_are_packed_and_padded(
    spark, tokenizer_file, library_ids
):
    rows = documents_with_invalid_ids() * 3
    pieces = pack_documents(
        documents(spark, rows), tokenizer_file, 0, window=100, shard_bytes=600
    )
    ids = [token_id for _, text in rows for token_id in [*library_ids(text), 0]]
    assert sequence_lengths(pieces.collect()).total() == len(ids)
    sequences = values(assemble_sequences(pieces, pad_id=99_999, window=100), "ids")
    padded = np.array([np.frombuffer(sequence, "<u4") for sequence in sequences])
    assert padded.shape[1] == 100 and sorted(padded[padded != 99_999]) == sorted(ids)


@pytest.mark.parametrize(
    "limits", [{}, {"MATCHES_AT_ONCE": 1, "DOCUMENTS_PER_SEED": 4}]
)
def test_seed_retrieves_top_unused_documents_across_shards(
    spark, tokenizer_file, monkeypatch, limits
):
    # With many seeds and few matches each, seeds consume each other's matches and must search again.
    for name, limit in limits.items():
        monkeypatch.setattr(packing, name, limit)
    texts = [generate_text(n, 6 + n % 7, vocabulary=40) for n in range(60)]
    docs = documents(spark, list(enumerate(texts)))
    full_index = ShardIndex(
        [text.encode() for text in texts], CorpusStatistics.of(docs)
    )
    pieces = sorted(
        pack_documents(docs, tokenizer_file, 0, window=64, shard_bytes=4000).collect()
    )
    remaining_ids = {
        piece.doc_id for piece in pieces if piece.start == 0 and piece.score
    }
    assert (
        len(remaining_ids) > 30
        and len({piece.sequence_id >> 32 for piece in pieces}) > 5
    )
    for piece in pieces:
        if piece.score is None:
            scores = full_index.scores(piece.doc_id)
        elif piece.start == 0:
            assert piece.doc_id == max(sorted(remaining_ids), key=scores.item)
            assert piece.score == pytest.approx(scores[piece.doc_id])
            remaining_ids.remove(piece.doc_id)


@pytest.mark.parametrize("depth", [1, 5, 200])
def test_search_prunes_only_shards_without_better_matches(monkeypatch, depth):
    statistics = CorpusStatistics(np.ones(packing.NUM_TERMS, np.float32), 100)
    long_texts = [
        generate_text(n % 20, 150, vocabulary=900).encode() for n in range(60)
    ]
    short_texts = [generate_text(n, 2, vocabulary=900).encode() for n in range(30)]
    texts = long_texts + short_texts + [b""] * 30
    seeds = [ShardIndex([text], statistics).terms.values for text in long_texts[:7]]
    full_index = ShardIndex(texts, statistics)
    scores = [full_index.scores(seed) for seed in range(7)]
    original_answers = packing.TermIndex.answers
    scored_shards = []

    def spy_answers(index, *queries):
        scored_shards.append(shard_start)
        return original_answers(index, *queries)

    monkeypatch.setattr(packing.TermIndex, "answers", spy_answers)
    matches = packing.SeedMatches(packing.Queries.of(seeds), depth)
    # The second shard searched duplicates texts from the first, and its copies win the tie-break.
    for shard_start in (30, 0, 60, 90):
        shard = ShardIndex(texts[shard_start : shard_start + 30], statistics)
        matches.search(
            shard.terms, shard.weights.values, np.arange(shard_start, shard_start + 30)
        )
    for seed_scores, top_k in zip(scores, np.vstack(matches.best), strict=True):
        actual = packing.MAX_DOC_NUMBER - (
            np.sort(top_k[top_k > 0])[::-1] & packing.MAX_DOC_NUMBER
        )
        assert actual.tolist() == [
            n for n in np.argsort(-seed_scores, kind="stable")[:depth] if seed_scores[n]
        ]
    assert scored_shards == ([30, 0] if depth < len(long_texts) else [30, 0, 60])


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"SCORES_AT_ONCE": 3000, "BUNDLES_AT_ONCE": 5},
        {"MOST_COMMON": 2, "BUNDLES_AT_ONCE": 2**30},
    ],
)
def test_single_pass_per_shard_finds_top_matches_for_all_seeds(monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(packing, name, limit)
    # Simulate two languages with disjoint frequent terms and shared rare terms.
    texts = [
        f"{generate_text(n, 15, 30).replace('w', 'xy'[n // 150 % 2])} {generate_text(n, n % 9, 2000)}".encode()
        for n in range(590)
    ]
    texts = [b"", *texts, *texts[:8], b""]
    statistics = CorpusStatistics(
        np.linspace(0.1, 9, packing.NUM_TERMS, dtype=np.float32), 20
    )
    full_index = ShardIndex(texts, statistics)
    vocabulary, columns = np.unique(full_index.terms.values, return_inverse=True)
    weights = np.zeros((len(texts), len(vocabulary)))
    weights[np.repeat(np.arange(len(texts)), full_index.terms.counts), columns] = (
        full_index.weights.values
    )
    scores = ((weights[:300] > 0) @ weights.T).astype(np.float32)
    expected = np.sort(
        packing._encode_matches(scores, np.arange(len(texts))) * (scores > 0)
    )[:, -7:]
    original_answers = packing.TermIndex.answers
    scored_shards = []

    def spy_answers(index, *queries):
        scored_shards.append(shard_start)
        return original_answers(index, *queries)

    monkeypatch.setattr(packing.TermIndex, "answers", spy_answers)
    seeds = np.split(full_index.terms.values, full_index.terms.offsets[1:-1])[:300]
    matches = packing.SeedMatches(packing.Queries.of(seeds), 7)
    for shard_start in (300, 0):
        shard = ShardIndex(texts[shard_start : shard_start + 300], statistics)
        matches.search(
            shard.terms, shard.weights.values, np.arange(shard_start, shard_start + 300)
        )
    assert np.sort(np.vstack(matches.best)).tolist() == expected.tolist()
    assert scored_shards == [300, 0]


def test_packed_documents_are_not_rescanned(spark, tokenizer_file, monkeypatch):
    original_best = packing.CorpusSearch.best
    row_counts = []

    def spy_best(search, *args):
        if not search.held:
            row_counts.append(search._rows.count())
        return original_best(search, *args)

    monkeypatch.setattr(packing.CorpusSearch, "best", spy_best)
    docs = documents(
        spark, [(n, generate_text(n, 6, vocabulary=40)) for n in range(48)]
    )
    pieces = pack_documents(docs, tokenizer_file, 0, window=40, shard_bytes=4000)
    assert set(values(pieces, "doc_id")) == set(range(48))
    assert row_counts[0] == 48 and row_counts[-1] <= 24


def test_pieces_do_not_accumulate_in_python_memory(
    spark, tokenizer_file, library_ids, monkeypatch
):
    original_pieces = packing.WindowFiller.pieces
    peak_bytes = []

    def trace_pieces(filler):
        piece_iter = original_pieces(filler)
        yield next(piece_iter)
        tracemalloc.start()
        try:
            yield from piece_iter
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(packing.WindowFiller, "pieces", trace_pieces)
    text = generate_text(1, 30_000)
    packed = pack_documents(documents(spark, [(1, text)]), tokenizer_file, 0, window=1)
    assert packed.count() == len(library_ids(text)) + 1
    assert peak_bytes[0] < 2**21


def test_search_has_bounded_driver_memory_overhead(spark, tokenizer_file):
    num_docs = 600
    docs = documents(
        spark, [(n, f"shared {generate_text(n, 300)}") for n in range(num_docs)]
    )
    search = packing.CorpusSearch(
        packing._encode_documents(docs, tokenizer_file, 0)[0], 2**20
    )
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        results = search.best(list(range(num_docs)), np.ones(num_docs, bool), num_docs)
        peak_bytes = (
            tracemalloc.get_traced_memory()[1]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes
        )
    finally:
        tracemalloc.stop()
    assert [len(results[seed]) for seed in range(num_docs)] == [num_docs] * num_docs
    assert all(
        packing.MAX_DOC_NUMBER - (results[n][0] & packing.MAX_DOC_NUMBER) == n
        for n in results
    )
    assert peak_bytes < 1.5 * sum(matches.nbytes for matches in results.values())


def test_matches_are_freed_before_next_search(spark, tokenizer_file, monkeypatch):
    original_best = packing.CorpusSearch.best
    match_refs = []
    live_counts = []

    def spy_best(search, *args):
        live_counts.append(sum(ref() is not None for ref in match_refs))
        results = original_best(search, *args)
        match_refs.extend(map(weakref.ref, results.values()))
        return results

    monkeypatch.setattr(packing.CorpusSearch, "best", spy_best)
    docs = documents(
        spark, [(n, generate_text(n, 6, vocabulary=40)) for n in range(12)]
    )
    pack_documents(docs, tokenizer_file, 0, window=40, shard_bytes=4000)
    assert len(live_counts) > 2 and not any(live_counts)
