"""Exact substring deduplication: remove long passages that occur earlier in the corpus.

Candidate text is partitioned into reference shards (see `passages`). Documents are streamed
through the suffix automata of the relevant shards, and matched words are removed wherever their
matching statistics reach the threshold.

1. Automata for the hottest shards are built once and broadcast, so their duplicates are matched
   map-side. Even a passage that makes up a third of the corpus never lands in a single partition.
2. The remaining text is shuffled by shard, since broadcasting every shard would be quadratic in
   corpus size. Each automaton is built in corpus order, so it contains only earlier text. A shard
   that is too large for one automaton is split into hash sub-partitions, called lanes.
3. The first occurrences of windows within each lane are deduplicated across lanes.

Each pass marks only windows that exactly match an earlier one, and a window's first occurrence is
always routed with its unmarked duplicates. The result is therefore exact regardless of the size
limits below.
"""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.llm.documents import ROW_KEY, with_row_key
from chainloom.llm.passages import PASSAGE_SCHEMA, find_shared_passages
from chainloom.llm.suffix_automaton import SuffixAutomaton
from chainloom.llm.tasks import make_arrow_udf, map_rows
from chainloom.llm.words import WHITESPACE_TABLE, find_word_boundaries
from chainloom.operators.scratch import Saved, scratch_scope
from chainloom.operators.skew import skew_aware_join, can_broadcast

# Maximum total text size of the broadcast shards. Their automata are about ten times larger.
BROADCAST_BYTES = 2**20
BROADCAST_SHARDS = 2**12
# Target load per lane. An automaton uses up to 600 bytes per word.
LANE_WORDS = 100_000
# Fixed processing overhead per passage, measured in words.
WORDS_PER_PASSAGE = 200

# A passage's `words` column is set to null once it is marked as a duplicate.
OPEN = "words IS NOT NULL"
MARKED = "words IS NULL"


def _total_load() -> Column:
    return F.sum(F.col("windows") + WORDS_PER_PASSAGE)


def _split_by_matches(
    passage: Sequence, words: list[bytes], match_lengths: list[int]
) -> Iterator[tuple]:
    """Split a passage into maximal runs of matched and unmatched windows."""
    *key, first, n_windows, _ = passage
    window_size = len(words) - n_windows + 1
    offset = 0
    for matched, run in groupby(match_lengths[window_size - 1 :], window_size.__le__):
        count = len(list(run))
        unmatched_text = (
            None
            if matched
            else b" ".join(words[offset : offset + count + window_size - 1])
        )
        yield *key, first + offset, count, unmatched_text
        offset += count


def _build_hot_shard_automata(passages: DataFrame, max_bytes: int) -> dict[int, bytes]:
    """Build pickled automata for the hottest shards from at most `max_bytes` of reference text."""

    def build_automata(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            automaton = SuffixAutomaton()
            for _, words in shard_rows:
                automaton.add(words.split())
            yield shard, pickle.dumps(automaton)

    is_reference = F.col("rank") == F.col("shard")
    size = F.sum(F.when(is_reference, F.length("words"))).alias("size")
    shards = passages.groupBy("shard").agg(
        _total_load().alias("load"), size, F.max("rank").alias("last")
    )
    candidates = shards.where(
        (F.col("last") > F.col("shard")) & (F.col("size") <= max_bytes)
    )
    hot_shards = (
        candidates.orderBy(F.desc("load"), "shard").limit(BROADCAST_SHARDS).collect()
    )
    running_sizes = accumulate(row.size for row in hot_shards)
    shard_ids = [
        str(row.shard)
        for row, total in zip(hot_shards, running_sizes)
        if total <= max_bytes
    ]
    if not shard_ids:
        return {}
    reference = passages.where(is_reference).where(f"shard IN ({', '.join(shard_ids)})")
    by_shard = (
        reference.select("shard", "words")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return dict(
        map_rows(by_shard, build_automata, "shard bigint, automaton binary").collect()
    )


def _match_broadcast(passages: DataFrame, max_bytes: int) -> DataFrame:
    """Mark windows in later documents that match the reference text of a broadcast shard."""
    automata = passages.sparkSession.sparkContext.broadcast(
        _build_hot_shard_automata(passages, max_bytes)
    )

    def match_broadcast_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        pickled, loaded = automata.value, {}
        for passage in rows:
            shard, rank, *_, text = passage
            if shard in pickled and rank > shard:
                if shard not in loaded:
                    loaded[shard] = pickle.loads(pickled[shard])
                words = text.split()
                yield from _split_by_matches(passage, words, loaded[shard].match(words))
            else:
                yield passage

    return map_rows(passages, match_broadcast_shards, PASSAGE_SCHEMA)


def _with_lanes(passages: Saved, lane_words: int) -> DataFrame:
    """Add `lanes`, the lane count of each passage's shard. Few shards need more than one."""
    counts = passages.rows.groupBy("shard").agg(
        F.ceil(_total_load() / lane_words).alias("lanes")
    )
    oversized = Saved(counts.where("lanes > 1"))
    lookup = (
        F.broadcast(oversized.rows)
        if can_broadcast(oversized.count)
        else oversized.rows
    )
    return skew_aware_join(passages, lookup, "shard", how="left").fillna({"lanes": 1})


def _split_into_windows(passage: Sequence) -> Iterator[tuple]:
    """Yield one row per window, sharded by content hash so identical windows are co-located."""
    _, *row_key, first, n_windows, text = passage
    words = text.split()
    for offset in range(n_windows):
        window = b" ".join(words[offset : offset + len(words) - n_windows + 1])
        yield xxhash.xxh64_intdigest(window) >> 1, *row_key, first + offset, 1, window


def _match_in_order(passages: DataFrame, n_lanes: Column) -> DataFrame:
    """Mark windows that occur earlier in the same shard and lane.

    The result is final for single-lane shards. Multi-lane shards also emit each unmatched window
    as its own row, for matching across lanes.
    """

    def match_lane(rows: Iterable[tuple]) -> Iterator[tuple]:
        automaton = SuffixAutomaton()
        # Collapse duplicate rows: they are the same document, not a later occurrence.
        for (_, is_final, *passage), _ in groupby(rows):
            words = passage[-1].split()
            for segment in _split_by_matches(passage, words, automaton.add(words)):
                if segment[-1] is None:
                    yield segment
                elif not is_final:
                    yield from _split_into_windows(segment)

    def match_growing_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, lane_rows in groupby(rows, itemgetter(0, 2)):
            yield from match_lane(lane_rows)

    lane = F.pmod(F.xxhash64(*ROW_KEY, "first"), n_lanes).alias("lane")
    sort_cols = ["shard", *ROW_KEY, "first", "windows"]
    salted = passages.select(
        lane, (n_lanes == 1).alias("is_final"), *sort_cols, "words"
    )
    ordered = salted.repartition("shard", "lane").sortWithinPartitions(
        "shard", "lane", *sort_cols[1:]
    )
    return map_rows(ordered, match_growing_shards, PASSAGE_SCHEMA)


def _merge_spans(duplicates: DataFrame, window_size: int) -> DataFrame:
    """Merge each document's overlapping or adjacent duplicate windows into sorted word `spans`."""
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("first", "end")
    prev_end = F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    end = F.col("first") + F.col("windows") + window_size - 1
    return (
        duplicates.select(*ROW_KEY, "first", end.alias("end"))
        .withColumn(
            "opens", F.when(F.col("first") <= prev_end, None).otherwise(F.col("first"))
        )
        .withColumn("start", F.max("opens").over(doc_window))
        .groupBy(*ROW_KEY, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("n_removed"),
        )
    )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove each span and its trailing whitespace, or leading whitespace if it ends the text."""
    starts, _ = find_word_boundaries(text.translate(WHITESPACE_TABLE))
    segments, offset = [], 0
    for span in spans:
        segments.append(text[offset : starts[span["start"]]])
        if span["end"] == len(starts):
            return b"".join(segments).rstrip()
        offset = starts[span["end"]]
    return b"".join([*segments, text[offset:]])


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = (
        doc_spans and _remove_spans(text.as_py(), doc_spans)
        for text, doc_spans in zip(texts, spans.to_pylist())
    )
    return pa.array(cleaned, pa.binary())


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    broadcast_bytes: int = BROADCAST_BYTES,
    lane_words: int = LANE_WORDS,
) -> DataFrame:
    """Remove every sequence of `min_words` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Words
    are split on ASCII whitespace and compared verbatim against the original input.

    Returns one row per input row: the original row as the `document` struct, the removed `spans`
    as word offsets, `n_removed`, and `kept_text`, whose formatting is otherwise preserved. Null,
    empty and short texts are unchanged. Null ids sort last, and rows with the same id are ordered
    by a hash of their text. Duplicate rows count as one document and get the same result.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    with scratch_scope() as retained:
        passages = find_shared_passages(docs, min_words)
        broadcast_pass = Saved(_match_broadcast(passages.rows, broadcast_bytes))
        passages.discard()
        unmatched = _with_lanes(broadcast_pass.where(OPEN), lane_words)
        lane_pass = Saved(_match_in_order(unmatched, F.col("lanes")))
        cross_lane_pass = _match_in_order(lane_pass.rows.where(OPEN), F.lit(1))
        duplicates = (
            broadcast_pass.rows.union(lane_pass.rows)
            .where(MARKED)
            .union(cross_lane_pass)
        )
        spans = Saved(_merge_spans(duplicates, min_words))
        retained.append(spans)

    text = F.col("document.text").cast("string")
    # Only send texts with spans to remove to the Python worker.
    udf_input = F.when(F.col("spans").isNotNull(), text.cast("binary"))
    cleaned = make_arrow_udf(docs.sparkSession, _remove_spans_batch, "binary")(
        udf_input, "spans"
    )
    return (
        with_row_key(docs)
        .join(spans.rows, ROW_KEY, "left")
        .select(
            "document",
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
            F.coalesce(cleaned.cast("string"), text).alias("kept_text"),
        )
    )


def apply_cleaned_text(cleaned: DataFrame) -> DataFrame:
    """Rebuild the input rows of `remove_repeated_passages` with their deduplicated text.

    Rows whose text was removed entirely are dropped. `n_chars`, if present, is recomputed for
    modified texts. All other rows pass through unchanged, even if their text is null or empty.
    """
    changed = F.col("n_removed") > 0
    kept_text = F.col("kept_text")
    updated = F.col("document").withField("text", kept_text)
    if n_chars_type := dict(cleaned.select("document.*").dtypes).get("n_chars"):
        updated = updated.withField("n_chars", F.length(kept_text).cast(n_chars_type))
    document = F.when(changed, updated).otherwise(F.col("document"))
    # A filter would evaluate the span-removal UDF a second time, in a second Python worker.
    return cleaned.select(
        F.inline(F.when(~changed | (kept_text != ""), F.array(document)))
    )
