"""Byte-level BPE that applies merges to a corpus's distinct words rather than to every text.

Spark counts the distinct pieces (pre-tokens) and applies the merges to them per partition. The
most frequent pieces form a size-bounded lexicon, which is broadcast to encode the texts without
a shuffle. Rarer pieces are batched across many documents and encoded in the same way.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.llm.arrays import Ragged, concat_ragged
from chainloom.llm.counting import most_frequent
from chainloom.llm.documents import doc_id, text_bytes
from chainloom.llm.merge_replay import RankedVocabulary
from chainloom.llm.pieces import ID_TYPE, KEY_BYTES, Lexicon, PieceCache, split_pieces
from chainloom.llm.tasks import (
    Batches,
    make_arrow_udf,
    chunk_by_size,
    map_columns,
    iter_text_ranges,
    slice_batches,
)
from chainloom.operators.scratch import Saved

# Each entry takes at most 75 bytes, including its token ids.
LEXICON_PIECES = 500_000
# Bytes of text per shard. A shard's distinct pieces are counted or encoded together.
SHARD_BYTES = 2**24


def _iter_shards(batches: Batches) -> Iterator[list[pa.RecordBatch]]:
    return chunk_by_size(
        slice_batches(batches), lambda batch: batch.nbytes, SHARD_BYTES
    )


def _count_pieces(batches: Batches) -> Iterator[Sequence]:
    for shard in _iter_shards(batches):
        pieces = pa.chunked_array(
            [split_pieces(batch["text"])[0].to_binary() for batch in shard]
        )
        yield pieces.value_counts().flatten()


def _build_corpus_lexicon(
    docs: DataFrame, vocabulary: Broadcast[RankedVocabulary], max_size: int
) -> Lexicon:
    """Return up to `max_size` of the most frequent pieces in the corpus, with their token ids."""

    def encode_pieces(batches: Batches) -> Iterator[Sequence]:
        for chunk in chunk_by_size(
            batches, lambda batch: batch.nbytes, SHARD_BYTES // 8
        ):
            pieces = pa.concat_arrays([batch["piece"] for batch in chunk])
            yield pieces, vocabulary.value.encode(pieces).to_binary()

    piece_counts = map_columns(
        docs.select(text_bytes()), _count_pieces, "piece binary, uses bigint"
    )
    short_df = piece_counts.where(F.length("piece") <= KEY_BYTES)
    repeated = Saved(
        short_df.groupBy("piece").agg(F.sum("uses").alias("uses")).where("uses > 1")
    )
    frequent = most_frequent(repeated.rows, F.col("uses"), max_size)
    encoded = map_columns(
        frequent.select("piece"), encode_pieces, "piece binary, ids binary"
    )
    piece_bytes, ids = (column.combine_chunks() for column in encoded.toArrow().columns)
    repeated.discard()
    return piece_bytes, Ragged.from_binary(ids, ID_TYPE)


class _WorkerCodec:
    """State broadcast to executors. Each worker builds its cache once and reuses it across tasks."""

    def __init__(self, vocabulary: RankedVocabulary, lexicon: Lexicon):
        self._vocabulary = vocabulary
        self._lexicon = lexicon

    @cached_property
    def cache(self) -> PieceCache:
        return PieceCache(self._vocabulary.encode, self._lexicon)


class BytePairCodec:
    """BPE encoder and decoder using the ranks in a `.tiktoken` file, without special tokens."""

    def __init__(self, spark: SparkSession, ranks_file: str):
        self._spark = spark
        self._vocabulary = spark.sparkContext.broadcast(RankedVocabulary(ranks_file))

    def encode(
        self, docs: DataFrame, lexicon_pieces: int = LEXICON_PIECES
    ) -> DataFrame:
        """Encode each row of `docs` as `doc_id`, `n_tokens` and `ids` (32-bit little-endian).

        Null or empty text produces no ids. Encoding is lossless, even for arbitrarily long words
        and invalid UTF-8. `lexicon_pieces` only affects performance.
        """
        lexicon = _build_corpus_lexicon(docs, self._vocabulary, lexicon_pieces)
        codec = self._spark.sparkContext.broadcast(
            _WorkerCodec(self._vocabulary.value, lexicon)
        )

        def encode_texts(batches: Batches) -> Iterator[Sequence]:
            for shard in _iter_shards(batches):
                encoded = codec.value.cache.encode([batch["text"] for batch in shard])
                for batch, ids in zip(shard, encoded, strict=True):
                    yield batch["doc_id"], ids.counts, ids.to_binary()

        texts = docs.select(doc_id(), text_bytes())
        return map_columns(
            texts, encode_texts, "doc_id bigint, n_tokens bigint, ids binary"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token ids to bytes (empty for null). Cast to string for the text."""
        vocabulary = self._vocabulary

        def decode_ids(column: pa.Array) -> pa.Array:
            parts = (
                Ragged.from_binary(column[rows], ID_TYPE)
                for rows in iter_text_ranges(column)
            )
            return concat_ragged(
                [vocabulary.value.decode(part) for part in parts]
            ).to_binary()

        return make_arrow_udf(self._spark, decode_ids, "binary")(ids)
