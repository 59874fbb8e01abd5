"""Compressed token files for a whole corpus, ordered by document id.

Each task writes one shard: a Parquet file with one `range_coder` block per row, along with the ids
and lengths of the complete documents in that block. Spark commits the files, so an executor failure
leaves no partial output. Each block can be decoded independently.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainloom.llm.arrays import Ragged, concat_ragged, counts_to_offsets
from chainloom.llm.documents import ROW_KEY, doc_id, rank, text_bytes, text_key
from chainloom.llm.range_coder import CorruptBlock, decode_block, encode_block
from chainloom.llm.tasks import Batches, chunk_by_size, map_columns, slice_batches
from chainloom.llm.tokenizer import broadcast_tokenizer

BLOCK_TOKENS = 1_500_000
BLOCK_SCHEMA = (
    "shard int, start_in_shard bigint, n_tokens bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, block binary"
)
# Each row is 1-2 MB and already compressed.
WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to the new directory `path`.

    A null or empty text produces only `end_id`. Rows with a null id sort last, rows with the same
    id are ordered by text hash, and duplicate rows are preserved. A block is flushed once it
    reaches `block_tokens` tokens, so a very long document only enlarges its own block.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_partition(batches: Batches) -> Iterator[Sequence]:
        shard, start = TaskContext.get().partitionId(), 0
        encoded = (
            (
                batch["doc_id"].to_pylist(),
                tokenizer.value.encode(batch["text"]).ended_by(end_id),
            )
            for batch in slice_batches(batches, block_tokens // 2)
        )
        for parts in chunk_by_size(
            encoded, lambda part: len(part[1].values), block_tokens
        ):
            doc_ids = [document_id for part_ids, _ in parts for document_id in part_ids]
            ids = concat_ragged([part for _, part in parts])
            row = (
                shard,
                start,
                len(ids.values),
                doc_ids,
                ids.counts,
                encode_block(ids.values),
            )
            yield [[value] for value in row]
            start += len(ids.values)

    sorted_docs = (
        docs.select(doc_id(), text_bytes(), rank(), text_key())
        .repartitionByRange(*ROW_KEY)
        .sortWithinPartitions(*ROW_KEY)
        .select("doc_id", "text")
    )
    map_columns(sorted_docs, encode_partition, BLOCK_SCHEMA).write.options(
        **WRITE_OPTIONS
    ).parquet(path)


def _decode_documents(batches: Batches) -> Iterator[Sequence]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            ids = Ragged(
                decode_block(block.as_py()),
                counts_to_offsets(np.asarray(lengths.values)),
            )
            if ids.offsets[-1] != len(ids.values):
                raise CorruptBlock(
                    "a token block does not fit the lengths of its documents"
                )
            starts = pa.array(start.as_py() + ids.offsets[:-1])
            yield doc_ids.values, starts, lengths.values, ids.to_binary()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (corpus token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # Only one row per file, so this is comparable in size to Spark's own file listing.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    with_offsets = blocks.join(
        F.broadcast(shards.select("shard", offset.alias("before"))), "shard"
    )
    start = (F.col("before") + F.col("start_in_shard")).alias("start")
    return map_columns(
        with_offsets.select(start, "doc_ids", "lengths", "block"),
        _decode_documents,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
