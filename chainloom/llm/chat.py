"""Format conversations as token ids with a loss mask.

Roles and texts are encoded separately, so no token spans a boundary, and special token ids are
inserted between them. These ids are outside the tokenizer's vocabulary, so no text can produce
them. Control strings in the text are also escaped, which keeps the rendered form unambiguous.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.llm.arrays import Ragged, counts_to_offsets, concat_ranges
from chainloom.llm.tasks import Batches, map_columns, map_rows
from chainloom.llm.tokenizer import CachedTokenizer, broadcast_tokenizer
from chainloom.operators.ordered import with_running_count
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import can_broadcast

PART_TURNS = 1024
CONVERSATION_BATCH_SIZE = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: `turn_start`, role, `text_start`, text, `turn_end`."""

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    # Roles whose text is included in the loss, and whether their `turn_end` token is included too.
    learnt_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end


class Escaper:
    """Doubles backslashes and inserts one after the first character of each control string."""

    def __init__(self, control_strings: Sequence[str]):
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise ValueError(
                "a control string needs two characters, and may hold no backslash"
            )
        patterns = (f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in control_strings)
        self._needs_escape = re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)


def _split_conversations(conversations: DataFrame, part_turns: int) -> DataFrame:
    """Collect sorted `turns` per `conv_id` and `part`. Only long conversations shuffle twice."""
    conv_id, turn = (F.col(name).cast("bigint") for name in ("conv_id", "turn"))
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    message = F.struct(
        turn.isNull().alias("unnumbered"),
        turn.alias("turn"),
        F.make_valid_utf8(role).alias("role"),
        F.make_valid_utf8(text).alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    turns = conversations.select(
        F.struct(conv_id.alias("id")).alias("key"), message.alias("said")
    )
    oversized = Saved(
        turns.groupBy("key").count().where(F.col("count") > part_turns).select("key")
    )
    turns_with_part = turns.withColumn("part", F.lit(0).cast("bigint"))
    if oversized.count:
        keys = (
            F.broadcast(oversized.rows)
            if can_broadcast(oversized.count)
            else oversized.rows
        )
        numbered = with_running_count(
            turns.join(keys, "key"), ["key"], ["said"], F.lit(1)
        )
        split_turns = numbered.select(
            "key", "said", F.expr(f"count_before DIV {part_turns}")
        )
        turns_with_part = turns_with_part.join(keys, "key", "left_anti").union(
            split_turns
        )
    parts = turns_with_part.repartition("key", "part").groupBy("key", "part")
    return parts.agg(F.sort_array(F.collect_list("said")).alias("turns")).select(
        F.col("key.id").alias("conv_id"), "part", "turns"
    )


def _encode_turns(
    turns: pa.StructArray, template: ChatTemplate, tokenizer: CachedTokenizer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode consecutive turns, returning the token ids, loss mask and turn offsets."""
    escaper = Escaper([*template.markers, *tokenizer.special_strings])
    fields = {name: turns.field(name).to_pylist() for name in ("role", "text")}
    roles, texts = (
        tokenizer.encode(pa.array(map(escaper.escape, segments), pa.binary()))
        for segments in fields.values()
    )
    offsets = counts_to_offsets(roles.counts + texts.counts + len(template.markers))
    starts, ends = offsets[:-1], offsets[1:] - 1
    text_starts = ends - texts.counts
    ids = np.empty(offsets[-1], np.int32)
    ids[starts], ids[text_starts - 1], ids[ends] = range(
        tokenizer.size, tokenizer.size + 3
    )
    ids[concat_ranges(starts + 1, roles.counts)] = roles.values
    ids[concat_ranges(text_starts, texts.counts)] = texts.values

    in_loss = np.array([role in template.learnt_roles for role in fields["role"]])
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[text_starts[in_loss]] += 1
    mask_deltas[ends[in_loss] + template.learn_turn_end] -= 1
    return ids, np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0, offsets


def _decode_part(
    ids: np.ndarray, mask: np.ndarray, tokenizer: CachedTokenizer
) -> Iterator[tuple[str, str, str]]:
    """Yield each turn's role, text and the text included in the loss, all still escaped."""
    for start, text_marker, end in np.flatnonzero(ids >= tokenizer.size).reshape(-1, 3):
        role_ids, text_ids = ids[start + 1 : text_marker], ids[text_marker + 1 : end]
        loss_ids = ids[start:end][mask[start:end]]
        yield tuple(
            tokenizer.decode(segment.tolist())
            for segment in (role_ids, text_ids, loss_ids)
        )


def _iter_conversation_batches(batches: Batches) -> Iterator[list[pa.Array]]:
    for batch in batches:
        for offset in range(0, len(batch), CONVERSATION_BATCH_SIZE):
            yield batch.slice(offset, CONVERSATION_BATCH_SIZE).columns


def _digest_conversations(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = (0, 0, 0)
        for _, _, transcript, loss_text, *counts in conv_parts:
            turns_hash.update(transcript)
            loss_hash.update(loss_text)
            totals = tuple(map(add, totals, counts))
        n_turns, loss_chars, formatted_chars = totals
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


class ChatFormat:
    """A chat template and tokenizer. The template's markers use the next three free token ids."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str,
        template: ChatTemplate = ChatTemplate(),
    ):
        self._tokenizer = broadcast_tokenizer(spark, tokenizer_file)
        self._template = template

    def encode(
        self, conversations: DataFrame, part_turns: int = PART_TURNS
    ) -> DataFrame:
        """Encode rows of `conv_id`, `turn`, `role` and `text` as training examples.

        Returns `conv_id`, `part`, `input_ids` and `loss_mask`, with one row per conversation, or
        per part if it has more than `part_turns` turns. Null roles and texts are treated as empty.
        Null turn numbers sort last, ties are broken by role and then text, and duplicate rows are
        kept as separate turns. Rows with a null `conv_id` form a single conversation.
        """
        tokenizer = self._tokenizer
        template = self._template

        def encode_parts(batches: Batches) -> Iterator[Sequence]:
            for *key, turns in _iter_conversation_batches(batches):
                ids, mask, offsets = _encode_turns(
                    turns.flatten(), template, tokenizer.value
                )
                bounds = offsets[counts_to_offsets(turns.value_lengths().to_numpy())]
                yield *key, Ragged(ids, bounds).to_lists(), Ragged(
                    mask, bounds
                ).to_lists()

        schema = "conv_id bigint, part bigint, input_ids array<int>, loss_mask array<boolean>"
        return map_columns(
            _split_conversations(conversations, part_turns), encode_parts, schema
        )

    def audit(self, examples: DataFrame) -> DataFrame:
        """Decode the output of `encode` and compute digests to validate against the source.

        Returns one row per conversation: `n_turns`; `turns_sha256`, over each role and text, both
        newline-terminated; `loss_chars` and `loss_sha256`, over the unescaped text included in
        the loss; and `formatted_chars`, the rendered length. Parts are decoded before the shuffle.
        A digest must be computed sequentially, so the decoded bytes are then hashed in part order.
        """
        tokenizer = self._tokenizer
        marker_chars = len("".join(self._template.markers))

        def decode_row(*columns: pa.ListScalar) -> tuple:
            ids, mask = (column.values.to_numpy(False) for column in columns)
            escaped = list(_decode_part(ids, mask, tokenizer.value))
            turns = [tuple(map(Escaper.unescape, turn)) for turn in escaped]
            transcript = "".join(f"{role}\n{text}\n" for role, text, _ in turns)
            loss_text = "".join(turn_loss_text for _, _, turn_loss_text in turns)
            n_chars = sum(
                marker_chars + len(role) + len(text) for role, text, _ in escaped
            )
            return (
                transcript.encode(),
                loss_text.encode(),
                len(turns),
                len(loss_text),
                n_chars,
            )

        def decode_parts(batches: Batches) -> Iterator[Sequence]:
            for conv_ids, parts, ids, masks in _iter_conversation_batches(batches):
                yield conv_ids, parts, *zip(*map(decode_row, ids, masks))

        decoded = map_columns(
            examples.select("conv_id", "part", "input_ids", "loss_mask"),
            decode_parts,
            "conv_id bigint, part bigint, said binary, learnt binary, "
            "n_turns bigint, loss_chars bigint, formatted_chars bigint",
        )
        return map_rows(
            decoded.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
            _digest_conversations,
            "conv_id bigint, n_turns bigint, turns_sha256 string, "
            "loss_chars bigint, loss_sha256 string, formatted_chars bigint",
        )
