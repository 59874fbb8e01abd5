"""Near-duplicate detection by Hamming distance between SimHash fingerprints."""

from collections.abc import Iterator, Sequence
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.graph.components import connected_components
from chainloom.llm.documents import doc_id, rank, text_bytes, text_key
from chainloom.llm.hamming import BITS, bit_matrix, find_close_pairs
from chainloom.llm.tasks import Batches, chunk_by_size, map_columns, map_rows
from chainloom.operators.scratch import Saved, scratch_scope
from chainloom.operators.skew import skew_aware_join, with_group_totals

# Matches the seed of Spark's built-in xxhash64.
SEED = 42
# Small enough that 16-bit counters cannot overflow.
SHINGLE_BATCH_SIZE = 2**15
LINK_BATCH_SIZE = 2**20


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Only ASCII letters are lowercased. A text with fewer than `shingle_words` words is a single
    shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    votes, total = np.zeros(BITS, np.int64), 0
    while (batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")).size:
        votes += bit_matrix(batch).sum(axis=0, dtype=np.uint16)
        total += len(batch)
    return int.from_bytes(
        np.packbits(2 * votes > total, bitorder="little"), "little", signed=True
    )


def _spanning_links(batches: Batches) -> Iterator[Sequence]:
    """Reduce each chunk of edges to a spanning forest of stars, so dense groups shuffle less."""
    for chunk in chunk_by_size(batches, len, LINK_BATCH_SIZE):
        endpoints = [
            np.concatenate([batch[col].to_numpy() for batch in chunk])
            for col in ("src", "dst")
        ]
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        root = np.arange(len(nodes))
        edges = node_indices.reshape(2, -1)
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            edges = root[edges]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield nodes[non_roots], nodes[root[non_roots]]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints at most `max_bits` apart.

    Returns one row per input row: `doc_id`, `fingerprint`, `component_id` (the group's smallest
    id), `kept` (true for the document with that id) and `text_key`. Null and blank texts have
    fingerprint 0 and are grouped like any other. If all ids in a group are null, so is its
    `component_id`. Ties are broken by the smaller `text_key`; duplicate rows get the same result.

    Only distinct fingerprints are searched, so exact duplicates add no search cost.
    """

    def fingerprint_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((*key, simhash(text, shingle_words)) for *key, text in rows)

    texts = docs.select(doc_id(), text_key(), text_bytes())
    schema = "doc_id bigint, text_key bigint, fingerprint bigint"
    hashed = Saved(map_rows(texts, fingerprint_texts, schema))
    sort_key = F.struct(rank("text_key"), "text_key", "doc_id")
    with scratch_scope() as retained:
        distinct = Saved(
            hashed.rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        edges = map_columns(
            find_close_pairs(distinct, max_bits), _spanning_links, "src long, dst long"
        )
        labels = connected_components(edges).toDF("fingerprint", "label")
        labelled = distinct.rows.join(labels, "fingerprint", "left")
        components = Saved(
            labelled.withColumn("label", F.coalesce("label", "fingerprint"))
        )
        retained.append(components)
    canonical = with_group_totals(components, "label", keeper=F.min("first"))
    return skew_aware_join(
        hashed, canonical.select("fingerprint", "keeper"), "fingerprint"
    ).select(
        "doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (sort_key == F.col("keeper")).alias("kept"),
        "text_key",
    )
