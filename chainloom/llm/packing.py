"""Pack related documents into training sequences using lexical retrieval.

See Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization"
(2023). The first pass computes corpus-wide BM25 statistics, and the second materializes each
document's token ids and term weights. Batches of seed documents then query all shards, and the
top matches per shard are merged. Seeds are processed sequentially, so each is assigned the
best-matching unused documents in the whole corpus.

The search is exact, so its cost is quadratic in the corpus size. A shard is pruned only if it
provably holds no better match. The driver keeps a few numbers per document to assign documents to
seeds, plus either the compressed queries or the matches of one batch.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.arrays import (
    Ragged,
    concat_ragged,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
)
from chainloom.llm.counting import sum_partition_counts
from chainloom.llm.documents import ROW_KEY, doc_id, rank, text_bytes, text_key
from chainloom.llm.pieces import ID_TYPE
from chainloom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    chunk_by_size,
    map_columns,
    map_rows,
    slice_batches,
)
from chainloom.llm.tokenizer import broadcast_tokenizer
from chainloom.llm.words import CASE_FOLD_TABLE, hash_words
from chainloom.operators.scratch import REMOVE_SHUFFLES, Saved
from chainloom.session import setting

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75
# Number of hash buckets for words, which bounds the size of the corpus statistics.
NUM_TERMS = 2**20
SHARD_BYTES = 2**22
# Fixed overhead added to each document's size, which bounds the number of documents per shard.
BYTES_PER_DOCUMENT = 512
# A term is common in a shard if more than this fraction of query-document pairs share it.
COMMON_SHARE = 1 / 256
# Maximum number of terms in the dense common-term matrix. The rest are scored from posting lists.
MOST_COMMON = 2**11
# Number of consecutive queries that share a scoring path: dense matrix or posting lists.
SIMILAR_QUERIES = 2**6
# A task buffers and sorts this many shards' worth of documents before splitting them into shards.
MAX_BUFFERED_SHARDS = 16
BUNDLES_AT_ONCE, SCORES_AT_ONCE = 2**13, 2**20
# A bundle packs four 16-bit query ids into one integer so that they are copied together.
LANES = 4
LANE_VALUES = 2**16
EVERY_LANE = np.uint64(0x0001_0001_0001_0001)
# This sort order clusters documents that have similar common terms.
SHARD_SORT_KEYS = [("kind", "ascending"), ("size", "descending")]
# Multiples of this step sum exactly in float64, so scores do not depend on the sharding.
WEIGHT_STEP = 2.0**-30
# Memory limits per search: number of seeds, total seed text bytes, and total number of matches.
# A seed whose matches were assigned to other seeds is retried, so the limits do not affect recall.
SEEDS_AT_ONCE = 2**12
SEED_BYTES = 2**26
MATCHES_AT_ONCE = 2**20
# Each seed in a batch leaves a split document at the end, so small corpora use small batches.
DOCUMENTS_PER_SEED = 16
# Matches are merged one query group at a time.
QUERIES_AT_ONCE, PIECES_AT_ONCE = 2**7, 2**17
# A piece takes several times more memory as a tuple than in Arrow's columnar format.
TUPLE_BATCH_SIZE = 2**10
# A match packs its score bits above `MAX_DOC_NUMBER - document`, so the largest value is the best.
MAX_DOC_NUMBER = 2**32 - 1


def _term_counts(words: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (document, term, count) arrays for the distinct document-term pairs, sorted."""
    keys = np.repeat(np.arange(len(words.counts)) * NUM_TERMS, words.counts)
    keys += words.values.view(np.int64) & (NUM_TERMS - 1)
    keys.sort()
    offsets = run_offsets(keys)
    unique_keys = keys[offsets[:-1]]
    return unique_keys // NUM_TERMS, unique_keys & (NUM_TERMS - 1), np.diff(offsets)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide BM25 statistics: IDF per term and mean document length."""

    idf: np.ndarray
    mean_words: float

    @classmethod
    def of(cls, docs: DataFrame) -> "CorpusStatistics":
        size = NUM_TERMS + 2

        def count_terms(batches: Batches) -> np.ndarray:
            counts = np.zeros(size, np.int64)
            doc_freqs, totals = np.split(counts, [NUM_TERMS])
            for texts in (
                batch["text"].to_pylist() for batch in slice_batches(batches)
            ):
                words = hash_words(texts, CASE_FOLD_TABLE)
                np.add.at(doc_freqs, _term_counts(words)[1], 1)
                totals += len(texts), len(words.values)
            return counts

        counts = sum_partition_counts(docs.select(text_bytes()), count_terms, size)
        doc_freqs, (num_docs, num_words) = np.split(counts, [NUM_TERMS])
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
            np.float32
        )
        return cls(idf, max(num_words, 1) / max(num_docs, 1))

    def weigh(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Return each text's kind and distinct term count, then the terms and their BM25 weights.

        The kind is the IDF of the text's term with the highest TF/IDF ratio. It tends to separate
        languages, and only determines which texts are scored together.
        """
        words = hash_words(texts, CASE_FOLD_TABLE)
        documents, terms, counts = _term_counts(words)
        length_norm = K1 * (1 - B + B * words.counts / self.mean_words)
        idf = self.idf[terms]
        weights = idf * (counts * (K1 + 1) / (counts + length_norm[documents]))
        weights = np.ceil(weights / WEIGHT_STEP) * WEIGHT_STEP
        terms_per_doc = np.bincount(documents, minlength=len(texts))

        ratios, (max_ratios, kinds) = counts / idf, np.zeros((2, len(texts)))
        np.maximum.at(max_ratios, documents, ratios)
        max_indices = np.flatnonzero(ratios == max_ratios[documents])
        kinds[documents[max_indices]] = idf[max_indices]
        return kinds, terms_per_doc, terms.astype(np.int32), weights.astype(np.float32)


def _size(text: bytes) -> int:
    return len(text) + BYTES_PER_DOCUMENT


def _column_to_ragged(table: pa.Table, column: str, dtype: str) -> Ragged:
    return Ragged.from_binary(table[column].combine_chunks(), dtype)


def _column_to_views(table: pa.Table, column: str, dtype: str) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each row of a binary column."""
    chunks = (
        Ragged.from_binary(chunk, dtype) for chunk in table[column].chunks if len(chunk)
    )
    return [
        view for values, offsets in chunks for view in np.split(values, offsets[1:-1])
    ]


def _bundle_queries(
    query_ids: np.ndarray, counts: np.ndarray, fill_value: int
) -> Ragged:
    """Pack query id lists of lengths `counts` into bundles, padded with `fill_value`."""
    offsets = counts_to_offsets(-(-counts // LANES))
    lanes = np.full(LANES * offsets[-1], fill_value, np.uint16)
    lanes[concat_ranges(LANES * offsets[:-1], counts)] = query_ids
    return Ragged(lanes.view(np.uint64), offsets)


@dataclass(frozen=True)
class Queries:
    """Inverted index of `count` seeds: `askers` has a posting list for each term in `vocabulary`.

    Posting lists are stored as bundles, with unused lanes set to `count`.
    """

    vocabulary: np.ndarray
    askers: Ragged
    count: int

    @classmethod
    def of(cls, seeds: Sequence[np.ndarray]) -> "Queries":
        query_freqs = np.zeros(NUM_TERMS, np.int32)
        for terms in seeds:
            query_freqs[terms] += 1
        vocabulary = np.flatnonzero(query_freqs).astype(np.int32)
        offsets = counts_to_offsets(-(-query_freqs[vocabulary] // LANES))
        next_lane = query_freqs
        next_lane[vocabulary] = LANES * offsets[:-1]
        lanes = np.full(LANES * offsets[-1], len(seeds), np.uint16)
        for seed, terms in enumerate(seeds):
            lanes[next_lane[terms]] = seed
            next_lane[terms] += 1
        return cls(
            vocabulary,
            Ragged(lanes.view(np.uint64), offsets.astype(np.int32)),
            len(seeds),
        )

    def compressed(self) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.output_stream(sink, "zstd") as stream:
            stream.write(pickle.dumps(self))
        return sink.getvalue().to_pybytes()

    @staticmethod
    def restored(compressed: np.ndarray) -> "Queries":
        return pickle.loads(pa.input_stream(pa.py_buffer(compressed), "zstd").read())

    def split(
        self, doc_fractions: np.ndarray, active_mask: np.ndarray
    ) -> tuple[np.ndarray, list, Ragged]:
        """Split the query terms between dense matrices and posting lists for a set of documents.

        `doc_fractions` is the fraction of those documents that contain each term. Returns the
        common terms; the runs of seeds that contain many of them, each with its term-by-seed
        matrix; and the common terms' posting lists for the remaining seeds. Seeds outside
        `active_mask` may be omitted from both the matrices and the posting lists.
        """
        (bundles, offsets), counts, width = (
            self.askers,
            self.askers.counts,
            self.count + 1,
        )
        costs = doc_fractions * counts
        common = np.flatnonzero(costs > COMMON_SHARE * self.count / LANES)
        common = common[np.argsort(-costs[common])[:MOST_COMMON]]
        query_ids = bundles[concat_ranges(offsets[common], counts[common])].view(
            np.uint16
        )
        has_term = np.zeros(len(common) * width, bool)
        has_term[
            np.repeat(np.arange(len(common)) * width, LANES * counts[common])
            + query_ids
        ] = True
        has_term = has_term.reshape(-1, width)[:, :-1] & active_mask

        groups = np.arange(self.count) // SIMILAR_QUERIES
        gains = np.einsum(
            "t,ts->s", doc_fractions[common], has_term
        ) - COMMON_SHARE * len(common)
        is_dense = (np.bincount(groups, gains) > 0)[groups]
        runs = (
            slice(*run) for run in pairwise(run_offsets(is_dense)) if is_dense[run[0]]
        )
        matrices = [(run, has_term[:, run].astype(float)) for run in runs]
        terms, sparse_queries = np.divmod(
            np.flatnonzero(has_term & ~is_dense), self.count
        )
        counts = np.bincount(terms, minlength=len(common))
        return common, matrices, _bundle_queries(sparse_queries, counts, self.count)


def _invert_seeds(batches: Batches) -> Iterator[Sequence]:
    """Yield one row with the seeds' `place` values in query order and their compressed index."""
    seeds = pa.Table.from_batches(batches)
    order = pc.sort_indices(seeds, SHARD_SORT_KEYS).to_numpy()
    terms = _column_to_views(seeds, "terms", "i4")
    queries = Queries.of([terms[i] for i in order])
    yield [seeds["place"].to_numpy()[order]], [queries.compressed()]


class TermIndex:
    """Document terms with corpus-wide BM25 weights. A query consists of all terms in its text."""

    def __init__(self, terms: Ragged, weights: Ragged):
        self.terms, self.weights = terms, weights

    @staticmethod
    def read(table: pa.Table) -> "TermIndex":
        return TermIndex(
            _column_to_ragged(table, "terms", "i4"),
            _column_to_ragged(table, "weights", "f4"),
        )

    @cached_property
    def _inverted(self) -> tuple[np.ndarray, ...]:
        order = np.argsort(self.terms.values)
        terms_per_doc = self.terms.counts
        documents = np.repeat(np.arange(len(terms_per_doc)), terms_per_doc)
        return self.terms.values[order], documents[order], self.weights.values[order]

    def scores(self, seed: int) -> np.ndarray:
        """Return each document's BM25 score, using the full text of `seed` as the query."""
        (terms, documents, weights), offsets = self._inverted, self.terms.offsets
        query_terms = self.terms.values[offsets[seed] : offsets[seed + 1]]
        starts = terms.searchsorted(query_terms)
        hits = concat_ranges(starts, terms.searchsorted(query_terms, "right") - starts)
        return np.bincount(documents[hits], weights[hits], len(offsets) - 1).astype(
            np.float32
        )

    def answers(
        self, queries: Queries, active_mask: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield blocks of documents with their float64 BM25 scores, one column per query.

        This index's terms must be indices into the query vocabulary. The queries, rather than the
        documents, are inverted, once for all shards, and common terms are scored by matrix
        multiplication. Queries outside `active_mask` may score too low. The score buffer is
        reused, so each block overwrites the previous one.
        """
        offsets = self.terms.offsets
        num_docs = len(self.terms.counts)
        vocab_size = len(queries.vocabulary)
        doc_fractions = np.bincount(self.terms.values, minlength=vocab_size) / num_docs
        common, matrices, sparse_postings = queries.split(doc_fractions, active_mask)
        postings = concat_ragged([queries.askers, sparse_postings])
        # Each entry packs a term's posting list offset and length, plus its column if it is common.
        entries = postings.offsets[:-1] << 32 | postings.counts << 16
        entries[common] = entries[vocab_size:] + np.arange(1, len(common) + 1)

        block_size = max(SCORES_AT_ONCE // (queries.count + len(common)), 1)
        buffer = np.empty((min(block_size, num_docs), queries.count + 1))
        for start in range(0, num_docs, block_size):
            bounds = offsets[start : start + block_size + 1]
            block_entries = entries.take(self.terms.values[bounds[0] : bounds[-1]])
            weights = self.weights.values[bounds[0] : bounds[-1]].astype(float)
            scores = buffer[: len(bounds) - 1]
            bounds = bounds - bounds[0]

            # Weights of non-common terms are written to column 0, which is never read.
            dense_weights = np.zeros((len(scores), len(common) + 1))
            row_starts = np.repeat(
                np.arange(len(dense_weights)) * dense_weights.shape[1], np.diff(bounds)
            )
            dense_weights.reshape(-1)[row_starts + (block_entries & 0xFFFF)] = weights
            scores.fill(0)
            for run, query_matrix in matrices:
                np.matmul(dense_weights[:, 1:], query_matrix, out=scores[:, run])
            starts = block_entries >> 32
            sizes = (block_entries >> 16) & 0xFFFF
            _accumulate_scores(
                scores, Ragged(weights, bounds), postings.values, starts, sizes
            )
            yield slice(start, start + block_size), scores[:, :-1]


def _accumulate_scores(
    scores: np.ndarray,
    weights: Ragged,
    bundles: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> None:
    """Add each weight to its row of `scores`, for the queries in `sizes` bundles from `starts`."""
    width = scores.shape[1]
    bounds = weights.offsets.tolist()
    offsets = counts_to_offsets(sizes)[weights.offsets]
    max_rows = LANE_VALUES // width
    row_starts = np.arange(max_rows, dtype=np.uint64) * width * EVERY_LANE
    counts = np.diff(offsets)
    chunk_ids = offsets[:-1] // BUNDLES_AT_ONCE + np.arange(len(scores)) // max_rows
    for start, end in pairwise(run_offsets(chunk_ids).tolist()):
        chunk = slice(bounds[start], bounds[end])
        flat_scores = scores[start:end].reshape(-1)
        cells = bundles.take(concat_ranges(starts[chunk], sizes[chunk]))
        cells += row_starts[: end - start].repeat(counts[start:end])
        lane_weights = (
            weights.values[chunk]
            .repeat(LANES)
            .reshape(-1, LANES)
            .repeat(sizes[chunk], axis=0)
        )
        flat_scores += np.bincount(
            cells.view(np.uint16), lane_weights.reshape(-1), len(flat_scores)
        )


class ShardIndex(TermIndex):
    """A `TermIndex` built from raw texts."""

    def __init__(self, texts: Sequence[bytes], statistics: CorpusStatistics):
        weighted_chunks = [
            statistics.weigh(chunk) for chunk in chunk_by_size(texts, len, SLICE_BYTES)
        ]
        self.kinds, counts, terms, weights = map(np.concatenate, zip(*weighted_chunks))
        super().__init__(
            Ragged(terms, counts_to_offsets(counts)),
            Ragged(weights, counts_to_offsets(counts)),
        )


def _encode_matches(scores: np.ndarray, documents: np.ndarray) -> np.ndarray:
    matches = scores.view(np.int32).astype(np.int64)
    matches <<= 32
    matches |= MAX_DOC_NUMBER - documents
    return matches


def _merge_top_matches(best: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the top k matches per row of both inputs, minimum first, with k the width of `best`."""
    matches = np.hstack([best, candidates])
    matches.partition(candidates.shape[1])
    return matches[:, candidates.shape[1] :]


def _score_lower_bounds(scores: np.ndarray) -> np.ndarray:
    """Return strict lower bounds on the doubles that round to `scores` and so could win a tie."""
    return np.nextafter(scores, 0).astype(float)


class SeedMatches:
    """Tracks each query's top `depth` matches across the shards searched so far."""

    def __init__(self, queries: Queries, depth: int):
        self._queries = queries
        self._slots = np.full(NUM_TERMS, -1, np.int32)
        self._slots[queries.vocabulary] = np.arange(len(queries.vocabulary))
        self._best = np.zeros((queries.count, depth), np.int64)
        # Matches above their query's score threshold are buffered to amortize the cost of merging.
        self._floors = np.zeros(queries.count)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._waiting_count = 0

    @property
    def best(self) -> list[np.ndarray]:
        """The top matches of each query group, padded with zeros."""
        self._merge()
        return [best for _, best in self._groups()]

    def search(self, terms: Ragged, weights: np.ndarray, documents: np.ndarray) -> None:
        """Search a shard, skipping it if none of its documents could improve any query's matches."""
        vocab_indices = self._slots.take(terms.values)
        hits = np.flatnonzero(vocab_indices >= 0)
        offsets = hits.searchsorted(terms.offsets)
        weights = weights[hits]
        index = TermIndex(
            Ragged(vocab_indices[hits], offsets), Ragged(weights, offsets)
        )
        upper_bound = np.add.reduceat(
            weights, np.unique(offsets)[:-1], dtype=float
        ).max(initial=0)
        if not (active_mask := self._floors < upper_bound).any():
            return
        for block, scores in index.answers(self._queries, active_mask):
            self._take(scores, documents[block])

    def _take(self, scores: np.ndarray, documents: np.ndarray) -> None:
        """Buffer the scores above the thresholds. If many qualify, merging them all is cheaper."""
        above_threshold = scores > self._floors
        if np.count_nonzero(above_threshold) > above_threshold.size // 8:
            for start, best in self._groups():
                rounded = scores[:, start : start + len(best)].astype(np.float32).T
                best[:] = _merge_top_matches(
                    best, _encode_matches(rounded, documents) * (rounded > 0)
                )
            self._raise_floors()
            return
        rows, seeds = np.divmod(np.flatnonzero(above_threshold), scores.shape[1])
        matches = _encode_matches(
            scores[rows, seeds].astype(np.float32), documents[rows]
        )
        self._waiting.append((seeds.astype(np.uint16), matches))
        self._waiting_count += len(matches)
        if self._waiting_count > self._best.size // 4:
            self._merge()

    def _groups(self) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(self._best), QUERIES_AT_ONCE):
            yield start, self._best[start : start + QUERIES_AT_ONCE]

    def _merge(self) -> None:
        if not self._waiting:
            return
        seeds, matches = map(np.concatenate, zip(*self._waiting))
        self._waiting, self._waiting_count = [], 0
        matches = matches[np.argsort(seeds, kind="stable")]
        offsets = counts_to_offsets(np.bincount(seeds, minlength=len(self._best)))
        for start, best in self._groups():
            counts = np.diff(offsets[start : start + len(best) + 1])
            valid_mask = np.arange(counts.max()) < counts[:, None]
            candidates = np.zeros(valid_mask.shape, np.int64)
            candidates[valid_mask] = matches[
                offsets[start] : offsets[start + len(best)]
            ]
            best[:] = _merge_top_matches(best, candidates)
        self._raise_floors()

    def _raise_floors(self) -> None:
        self._floors = _score_lower_bounds(
            (self._best[:, 0] >> 32).astype(np.int32).view(np.float32)
        )


def _group_into_shards(batches: Batches, shard_bytes: int) -> Iterator[pa.Table]:
    """Group documents into shards of similar kind and length, sorting within a bounded buffer."""

    def estimate_bytes(batch: pa.RecordBatch) -> int:
        return (
            batch["terms"].nbytes
            + batch["weights"].nbytes
            + BYTES_PER_DOCUMENT * len(batch)
        )

    for buffer in chunk_by_size(
        batches, estimate_bytes, MAX_BUFFERED_SHARDS * shard_bytes
    ):
        table = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        order = pc.sort_indices(table, SHARD_SORT_KEYS).to_numpy()
        sizes = (
            2 * pc.binary_length(table["terms"]).to_numpy()[order] + BYTES_PER_DOCUMENT
        )
        for start, end in pairwise(
            run_offsets(counts_to_offsets(sizes)[:-1] // shard_bytes)
        ):
            yield table.take(order[start:end])
        del table


def _encode_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int
) -> tuple[DataFrame, str]:
    """Materialize each document's terms and token ids, keyed by a `place` in row key order.

    Token ids are stored in the narrowest dtype that fits them, which is also returned.
    """
    spark = docs.sparkSession
    statistics = spark.sparkContext.broadcast(CorpusStatistics.of(docs))
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    id_type = np.min_scalar_type(max(tokenizer.value.size - 1, end_id)).str

    def encode_documents(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches, SHARD_BYTES):
            texts = batch["text"].to_pylist()
            index = ShardIndex(texts, statistics.value)
            ids = tokenizer.value.encode(batch["text"]).ended_by(end_id)
            ragged_columns = (
                index.terms,
                index.weights,
                Ragged(ids.values.astype(id_type), ids.offsets),
            )
            scalar_columns = index.kinds, [_size(text) for text in texts], ids.counts
            yield batch["doc_id"], *scalar_columns, *(
                column.to_binary() for column in ragged_columns
            )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = docs.select(rank(), text_key(), doc_id(), text_bytes())
    sorted_df = keyed_df.repartitionByRange(
        num_partitions, *ROW_KEY
    ).sortWithinPartitions(*ROW_KEY)
    encoded_df = map_columns(
        sorted_df.select("doc_id", "text"),
        encode_documents,
        "doc_id bigint, kind double, size bigint, doc_tokens bigint, "
        "terms binary, weights binary, ids binary",
    )
    with setting(spark, "spark.sql.parquet.compression.codec", "zstd"):
        return (
            Saved(encoded_df.withColumn("place", F.monotonically_increasing_id())).rows,
            id_type,
        )


class CorpusSearch:
    """Exact BM25 retrieval over materialized documents, numbered in `place` order."""

    def __init__(self, df: DataFrame, shard_bytes: int):
        self._rows = df.select("place", "kind", "size", "weights", "terms")
        self._spark = df.sparkSession
        self._shard_bytes = shard_bytes
        metadata = df.select("place", "size", "doc_tokens").toArrow().sort_by("place")
        self.places, self.sizes, self.lengths = (
            column.to_numpy() for column in metadata.columns
        )
        # `place` values are consecutive except for a gap after each partition that was written.
        self._firsts = run_offsets(self.places - np.arange(len(self.places)))[:-1]
        self._bytes = self.sizes.sum()
        self._copy: Saved | None = None
        self.held: tuple[np.ndarray, TermIndex] | None = None

    def _select(self, documents: np.ndarray, *columns: str) -> DataFrame:
        predicate = f"place IN ({','.join(map(str, self.places[documents]))})"
        return self._tasks().where(predicate).select("place", *columns)

    def _tasks(self) -> DataFrame:
        return self._rows.coalesce(self._spark.sparkContext.defaultParallelism)

    @contextmanager
    def _picking(self, mask: np.ndarray) -> Iterator[Callable[[Batches], Batches]]:
        """Yield an executor-side function that filters documents by `mask` and adds `number`."""
        run_starts = self._firsts
        first_places = self.places[self._firsts]
        bitmap = self._spark.sparkContext.broadcast(
            np.packbits(mask, bitorder="little")
        )

        def filter_batches(batches: Batches) -> Batches:
            for batch in batches:
                places = batch["place"].to_numpy()
                runs = first_places.searchsorted(places, "right") - 1
                doc_numbers = places - first_places[runs] + run_starts[runs]
                selected = (
                    bitmap.value[doc_numbers >> 3] >> (doc_numbers & 7) & 1
                ).astype(bool)
                if selected.any():
                    yield batch.append_column("number", pa.array(doc_numbers)).filter(
                        selected
                    )

        yield filter_batches
        bitmap.destroy()

    def _saved(self, mask: np.ndarray) -> Saved:
        def select_rows(batches: Batches) -> Iterator[Sequence]:
            return (batch.columns[:-1] for batch in filter_batches(batches))

        with (
            self._picking(mask) as filter_batches,
            setting(self._spark, "spark.sql.parquet.compression.codec", "zstd"),
            # Small row groups let the files be split evenly across search tasks.
            setting(self._spark, "parquet.block.size", str(SHARD_BYTES // 4)),
        ):
            return Saved(
                map_columns(self._tasks(), select_rows, self._rows.schema.toDDL())
            )

    def narrow_to(self, remaining: np.ndarray) -> None:
        """Drop the fully packed documents once they make up half of the data a search scans.

        Once the remaining documents fit in one shard, they are collected to the driver and
        searched without Spark jobs.
        """
        remaining_bytes = self.sizes.sum(where=remaining)
        previous_copy = self._copy
        if remaining_bytes <= self._shard_bytes:
            documents = np.flatnonzero(remaining)
            table = (
                self._select(documents, "terms", "weights").toArrow().sort_by("place")
            )
            self.held = documents, TermIndex.read(table)
        elif 2 * remaining_bytes <= self._bytes:
            self._copy = self._saved(remaining)
            self._rows, self._bytes = self._copy.rows, remaining_bytes
        else:
            return
        if previous_copy:
            previous_copy.discard()

    def best(
        self, seeds: list[int], unused: np.ndarray, depth: int
    ) -> dict[int, np.ndarray]:
        """Return each seed's top `depth` matches among unused documents sharing a term with it."""
        if not self.held:
            return self._best_of_all_shards(
                np.sort(seeds), unused, min(depth, int(unused.sum()))
            )
        (documents, index), matches_by_seed = self.held, {}
        for seed in seeds:
            scores = index.scores(documents.searchsorted(seed))
            matches = _encode_matches(scores, documents)[
                unused[documents] & (scores > 0)
            ]
            matches_by_seed[seed] = np.sort(matches)[::-1][:depth]
        return matches_by_seed

    def _queries(self, seeds: np.ndarray) -> tuple[list[int], Broadcast[np.ndarray]]:
        """Return the seeds in query order and a broadcast of their compressed inverted index.

        Building the index takes several times the memory of the terms, so it runs in an executor
        task. `SEED_BYTES` bounds that task's input.
        """
        seeds_df = self._select(seeds, "kind", "size", "terms").repartition(1)
        with setting(self._spark, REMOVE_SHUFFLES, "true"):
            row = map_columns(
                seeds_df, _invert_seeds, "places array<bigint>, index binary"
            ).toArrow()
        queries = self._spark.sparkContext.broadcast(
            _column_to_views(row, "index", "u1")[0]
        )
        return self.places.searchsorted(row["places"][0].as_py()).tolist(), queries

    def _best_of_all_shards(
        self, seeds: np.ndarray, unused: np.ndarray, depth: int
    ) -> dict:
        spark = self._spark
        shard_bytes = self._shard_bytes
        seeds, queries = self._queries(seeds)

        def search_shards(batches: Batches) -> Iterator[Sequence]:
            matches = SeedMatches(Queries.restored(queries.value), depth)
            for shard in _group_into_shards(filter_batches(batches), shard_bytes):
                terms = _column_to_ragged(shard, "terms", "i4")
                weights = _column_to_ragged(shard, "weights", "f4")
                matches.search(terms, weights.values, shard["number"].to_numpy())
            return (
                ([group], [best.tobytes()]) for group, best in enumerate(matches.best)
            )

        def merge_matches(rows: Iterator[tuple]) -> Iterator[tuple]:
            best = {}
            for group, packed in rows:
                matches = np.frombuffer(packed, np.int64).reshape(-1, depth)
                best[group] = (
                    _merge_top_matches(best[group], matches)
                    if group in best
                    else matches
                )
            return (
                (group, np.sort(matches)[:, ::-1].tobytes())
                for group, matches in best.items()
            )

        schema = "seed_group int, matches binary"
        with (
            self._picking(unused) as filter_batches,
            setting(spark, REMOVE_SHUFFLES, "true"),
        ):
            matches_df = map_columns(self._tasks(), search_shards, schema)
            merged = map_rows(
                matches_df.repartition("seed_group"), merge_matches, schema
            ).toArrow()
        queries.destroy()
        groups = dict(
            zip(
                merged["seed_group"].to_pylist(),
                _column_to_views(merged, "matches", "i8"),
            )
        )
        rows = (
            row for group in sorted(groups) for row in groups[group].reshape(-1, depth)
        )
        return {
            seed: row[: np.count_nonzero(row)]
            for seed, row in zip(seeds, rows, strict=True)
        }


class WindowFiller:
    """Greedily assigns documents to context windows.

    Each window starts with a seed document, followed by the seed's nearest unused neighbours.
    The document that overflows is split, and its remainder is queued to seed a later window. When
    a seed runs out of neighbours, the next seed continues the window. When only remainders are
    left, they are matched against each other.
    """

    def __init__(self, search: CorpusSearch, shard_bytes: int, window: int):
        self._search = search
        self._shard_bytes = shard_bytes
        self._window = window
        self._left = search.lengths.copy()
        self._unused = np.zeros(len(self._left), bool)
        self._unused_count = 0
        # Queue of upcoming seeds. One that has not been split may still be claimed by another seed.
        self._waiting: list[int] = []
        self._sequence = self._offset = self._bytes = 0

    def pieces(self) -> Iterator[tuple]:
        """Yield (place, start, length, sequence_id, offset, score) for each piece."""
        search = self._search
        while self._left.any():
            self._unused, self._waiting = self._left > 0, []
            self._unused_count = int(self._unused.sum())
            batch_size = max_batch_size = min(
                self._unused_count // DOCUMENTS_PER_SEED + 1, SEEDS_AT_ONCE
            )
            while self._unused_count:
                if not search.held:
                    search.narrow_to(self._left > 0)
                seeds = self._next_seeds(1 if search.held else batch_size)
                # A single-seed batch gets enough matches to fill any window.
                depth = -(-max(MATCHES_AT_ONCE, self._window + 1) // len(seeds))
                matches = search.best(seeds, self._unused, depth)
                for seed in seeds:
                    if self._left[seed] and self._unused_count:
                        yield from self._draw(
                            seed, matches[seed], len(matches[seed]) < depth
                        )
                del matches
                self._waiting = [
                    document for document in self._waiting if self._left[document]
                ]
                # When seeds compete for the same documents, use fewer seeds with more matches each.
                num_packed = int((self._left[seeds] == 0).sum())
                batch_size = min(
                    max(num_packed + num_packed // 2 + 1, (len(seeds) + 1) // 2),
                    max_batch_size,
                )

    def _next_seeds(self, count: int) -> list[int]:
        seeds = self._waiting[:count]
        if len(seeds) < count:
            seeds += np.flatnonzero(self._unused)[: count - len(seeds)].tolist()
        return next(
            chunk_by_size(dict.fromkeys(seeds), self._search.sizes.item, SEED_BYTES)
        )

    def _draw(
        self, seed: int, matches: np.ndarray, is_exhaustive: bool
    ) -> Iterator[tuple]:
        """Yield the pieces of a seed and its neighbours, or nothing if the search needs a retry."""
        documents = MAX_DOC_NUMBER - (matches & MAX_DOC_NUMBER)
        available = self._unused[documents] & (documents != seed)
        documents = documents[available]
        scores = (matches[available] >> 32).astype(np.int32).view(np.float32)
        remaining_capacity = -(self._offset + self._left[seed]) % self._window
        if not is_exhaustive and self._left[documents].sum() < remaining_capacity:
            return
        self._claim(seed)
        while self._left[seed]:
            yield self._lay(seed, None)
        for document, score in zip(documents, scores):
            if self._offset:
                self._claim(document)
                yield self._lay(document, float(score))
            if self._left[document]:
                self._waiting.append(int(document))
                return

    def _claim(self, document: int) -> None:
        self._unused_count -= int(self._unused[document])
        self._unused[document] = False

    def _lay(self, document: int, score: float | None) -> tuple:
        """Append as many of a document's remaining tokens as fit the window, and return the piece."""
        search = self._search
        remaining = self._left.item(document)
        start = search.lengths.item(document) - remaining
        length = min(remaining, self._window - self._offset)
        piece = (
            search.places.item(document),
            start,
            length,
            self._sequence,
            self._offset,
            score,
        )
        self._left[document] -= length
        self._offset += length
        if length == remaining:
            self._bytes += search.sizes.item(document)
        if self._bytes >= self._shard_bytes:
            self._sequence, self._offset, self._bytes = (
                ((self._sequence >> 32) + 1) << 32,
                0,
                0,
            )
        elif self._offset == self._window:
            self._sequence, self._offset = self._sequence + 1, 0
        return piece


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 1024,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into `window`-token sequences.

    Returns one row per piece: `sequence_id` and the piece's `offset` in that sequence; `doc_id`
    and the piece's `start` and `length` within the document's `doc_tokens`; its BM25 `score`
    against the seed, null for the seed itself; and its token `ids` as 32-bit little-endian
    integers. Every token belongs to exactly one piece. All sequences are full except the last of
    each output shard (`sequence_id >> 32`), and a shard holds about `shard_bytes` of documents.
    Sequence ids are unique but not consecutive, and the remainder of a split document may appear
    in any later sequence. Neighbours are retrieved from the whole corpus.

    A null or empty text is encoded as just `end_id`, and a very long one fills entire sequences.
    Every row is packed, including duplicates and rows without an id. Ties between neighbours are
    broken by document id, so the result does not depend on how the input is partitioned.
    """
    spark = docs.sparkSession
    encoded_df, id_type = _encode_documents(docs, tokenizer_file, end_id)
    filler = WindowFiller(CorpusSearch(encoded_df, shard_bytes), shard_bytes, window)
    fields = "start", "length", "sequence_id", "offset", "score"
    plan_schema = pa.schema(
        dict.fromkeys(["place", *fields], pa.int64()) | {"score": pa.float64()}
    )

    def to_arrow_table(pieces: Sequence[tuple]) -> pa.Table:
        return pa.table(list(zip(*pieces)), schema=plan_schema)

    def materialize(tables: Sequence[pa.Table]) -> DataFrame:
        return Saved(spark.createDataFrame(pa.concat_tables(tables))).rows

    def split_documents(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches, SHARD_BYTES):
            pieces = batch["pieces"]
            start, length, sequence, offset, score = pieces.flatten().flatten()
            parent_indices = np.repeat(
                np.arange(len(batch)), pieces.value_lengths().to_numpy()
            )
            doc_ids, doc_tokens = (
                batch.select(["doc_id", "doc_tokens"]).take(parent_indices).columns
            )
            ids = Ragged.from_binary(batch["ids"], id_type).values.astype(ID_TYPE)
            piece_tokens = Ragged(ids, counts_to_offsets(length.to_numpy())).to_binary()
            yield sequence, offset, doc_ids, start, length, doc_tokens, score, piece_tokens

    tables = map(to_arrow_table, batched(filler.pieces(), TUPLE_BATCH_SIZE))
    plan_chunks = map(materialize, batched(tables, PIECES_AT_ONCE // TUPLE_BATCH_SIZE))
    plan_df = reduce(
        DataFrame.union, plan_chunks, spark.createDataFrame(plan_schema.empty_table())
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct(*fields)))
    doc_pieces_df = plan_df.groupBy("place").agg(sorted_pieces.alias("pieces"))
    return map_columns(
        encoded_df.join(doc_pieces_df, "place").select(
            "doc_id", "doc_tokens", "pieces", "ids"
        ),
        split_documents,
        "sequence_id bigint, offset bigint, doc_id bigint, start bigint, length bigint, "
        "doc_tokens bigint, score double, ids binary",
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, window: int = 1024
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `window` and `pieces` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, part: F.concat(acc, part.ids)
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
