"""Partition candidate duplicate passages into reference shards, co-locating identical windows.

A window's anchor is the minimum hash of its word n-grams, as in winnowing. Identical windows have
the same anchor, so a window whose anchor occurs only once cannot be a duplicate. Every other window
is assigned to the shard of the first document that contains its anchor. A copied span of text maps
to that shard throughout, so it is shuffled as a single passage.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.llm.arrays import Ragged, counts_to_offsets, concat_ranges
from chainloom.llm.documents import rank, text_bytes, text_key
from chainloom.llm.tasks import Batches, map_columns, map_rows, slice_batches
from chainloom.llm.words import WHITESPACE_TABLE, GOLDEN_RATIO_64, hash_words, mix64
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import skew_aware_join

# Anchor n-gram size: long enough to be rare in prose, short enough for many windows to share one.
ANCHOR_WORDS = 8
# Longer spans are split into overlapping passages to bound the row size.
PASSAGE_WINDOWS = 4096

# A passage covers `windows` consecutive windows, starting at word index `first` of its document.
PASSAGE_SCHEMA = (
    "shard bigint, rank bigint, text_key bigint, first int, windows int, words binary"
)


def _find_anchor_runs(words: Ragged, window: int) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that share an anchor.

    Returns each run's text index, anchor, first word index, window count, and whether the anchor
    recurs within the run.
    """
    ngram_size = min(ANCHOR_WORDS, window)
    window_counts = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    ngrams = words.values.copy()
    for shift in range(1, ngram_size):
        ngrams *= GOLDEN_RATIO_64
        ngrams[:-shift] += words.values[shift:]
    ngrams = mix64(ngrams)
    # Pack the position into the low 32 bits so that ties resolve to the leftmost n-gram.
    packed = ngrams << 32 | np.arange(len(ngrams), dtype=np.uint64)
    window_min = packed.copy()
    for shift in range(1, window - ngram_size + 1):
        np.minimum(window_min[:-shift], packed[shift:], out=window_min[:-shift])
    positions = (window_min[starts] & 0xFFFFFFFF).view(np.int64)
    anchors = ngrams[positions].view(np.int64)
    text_offsets = counts_to_offsets(window_counts)
    is_run_start = np.ones(len(starts) + 1, bool)
    is_run_start[1:-1] = anchors[1:] != anchors[:-1]
    is_run_start[text_offsets] = True
    offsets = np.flatnonzero(is_run_start)
    first, last = offsets[:-1], offsets[1:] - 1
    text_indices = text_offsets.searchsorted(first, "right") - 1
    recurs = positions[first] != positions[last]
    return (
        text_indices,
        anchors[first],
        first - text_offsets[text_indices],
        np.diff(offsets),
        recurs,
    )


def _find_shared_spans(docs: DataFrame, window: int) -> Saved:
    """Return the spans (`stretches`) of windows with repeated anchors, per document that has any."""

    def find_anchors(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches):
            text_indices, *runs = _find_anchor_runs(
                hash_words(batch["text"].to_pylist(), WHITESPACE_TABLE), window
            )
            yield batch["rank"].take(text_indices), *runs

    schema = "rank bigint, anchor bigint, first int, windows int, recurs boolean"
    runs = Saved(map_columns(docs.select(rank(), text_bytes()), find_anchors, schema))
    anchor_shards_df = (
        runs.rows.groupBy("anchor")
        .agg(
            F.min("rank").alias("shard"),
            F.sum(1 + F.col("recurs").cast("int")).alias("uses"),
        )
        .where("uses > 1")
        .drop("uses")
    )
    # Gaps and islands: contiguous runs have the same number of skipped windows before them.
    window_spec = Window.partitionBy("rank", "shard").orderBy("first")
    end = F.col("first") + F.col("windows")
    spans = Saved(
        skew_aware_join(runs, anchor_shards_df, "anchor")
        .repartition("rank")
        .withColumn("skipped", end - F.sum("windows").over(window_spec))
        .groupBy("rank", "shard", "skipped")
        .agg(F.min("first").alias("first"), F.max(end).alias("end"))
        .groupBy("rank")
        .agg(F.collect_list(F.array("shard", "first", "end")).alias("stretches"))
    )
    runs.discard()
    return spans


def find_shared_passages(docs: DataFrame, window: int) -> Saved:
    """Return passages covering each repeated window, with all its occurrences in one `shard`."""

    def extract_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *row_key, spans, text in rows:
            words = text.split()
            # Rows with the same id share their spans, which may then overlap or run past the text.
            covered_until: dict[int, int] = {}
            for shard, start, end in sorted(spans):
                start = max(start, covered_until.get(shard, 0))
                end = min(end, len(words) - window + 1)
                covered_until[shard] = max(start, end)
                for first in range(start, end, PASSAGE_WINDOWS):
                    num_windows = min(PASSAGE_WINDOWS, end - first)
                    passage = b" ".join(words[first : first + num_windows + window - 1])
                    yield shard, *row_key, first, num_windows, passage

    spans = _find_shared_spans(docs, window)
    joined_df = docs.select(rank(), text_key(), text_bytes()).join(spans.rows, "rank")
    candidates_df = joined_df.select("rank", "text_key", "stretches", "text")
    passages = Saved(map_rows(candidates_df, extract_passages, PASSAGE_SCHEMA))
    spans.discard()
    return passages
