"""Batched byte-pair encoding (BPE) that applies the vocabulary's merges in rank order."""

import base64
import heapq
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from chainloom.llm.arrays import Ragged, counts_to_offsets, run_offsets
from chainloom.llm.pieces import ID_TYPE

# Byte-level BPE pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NONE = -1


class RankedVocabulary:
    """A trained BPE vocabulary loaded from a rank file with one base64 token and its id per line.

    Two adjacent tokens merge if their concatenation is a token. Lower ids merge first.
    """

    def __init__(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        token_to_id = {base64.b64decode(token): int(rank) for token, rank in lines}
        id_to_token = {rank: token for token, rank in token_to_id.items()}
        self._size = max(id_to_token) + 1
        self._spelling = pa.array(
            [id_to_token.get(rank) for rank in range(self._size)], pa.binary()
        )
        self._byte_ids = np.array(
            [token_to_id[bytes([value])] for value in range(256)], np.int32
        )
        merges = sorted(
            (
                self._pair(
                    token_to_id[token[:split_idx]], token_to_id[token[split_idx:]]
                ),
                rank,
            )
            for token, rank in token_to_id.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in token_to_id and token[split_idx:] in token_to_id
        )
        self._pairs, self._ranks = np.array([*merges, (2**62, NONE)]).T.copy()

    def _pair(self, left, right):
        return left * np.int64(self._size + 1) + right

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = self._pair(left, right)
        idx = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[idx] == pairs, self._ranks[idx], NONE)

    def replay(self, words: Ragged) -> Ragged:
        """Apply BPE merges to the bytes of `words` and return their token ids.

        All words share one linked list of tokens, with a sentinel after each word. An inverted
        index maps each merge rank to the positions where it applies. A merge changes only the pairs
        to the left and right of those positions, so only those pairs are looked up and reindexed.
        """
        sentinel = self._size
        tokens = (
            Ragged(self._byte_ids[words.values], words.offsets)
            .ended_by(sentinel)
            .values
        )
        positions = np.arange(len(tokens), dtype=np.int32)
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)
        pending_ranks = np.full_like(tokens, NONE)
        index: dict[int, list[np.ndarray]] = {}
        rank_heap: list[int] = []

        def enqueue_merges(pair_pos: np.ndarray) -> None:
            pending_ranks[pair_pos] = ranks = self._merge_ranks(
                tokens[pair_pos], tokens[next_pos[pair_pos]]
            )
            order = ranks.argsort()
            ranks, pair_pos = ranks[order], pair_pos[order]
            offsets = run_offsets(ranks)
            for rank, (start, end) in zip(
                ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
            ):
                if rank in index:
                    index[rank].append(pair_pos[start:end])
                elif rank != NONE:
                    index[rank] = [pair_pos[start:end]]
                    heapq.heappush(rank_heap, rank)

        for start in range(0, len(positions), 2**18):
            enqueue_merges(positions[start : start + 2**18])
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            candidates = np.concatenate(index.pop(rank))
            if (left := candidates[pending_ranks[candidates] == rank]).size:
                left = _drop_overlaps(left, next_pos)
                right = next_pos[left]
                tokens[left], tokens[right], pending_ranks[right] = rank, NONE, NONE
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                enqueue_merges(np.concatenate([prev_pos[left], left]))

        tokens = tokens[tokens != NONE]
        counts = np.diff(np.flatnonzero(tokens == sentinel), prepend=-1) - 1
        return Ragged(
            tokens[tokens != sentinel].astype(ID_TYPE), counts_to_offsets(counts)
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode binary `texts` as token ids, treating each `SPLIT_PATTERN` match as a word."""
        # This regex engine matches the same letters as tiktoken's. Others differ in Unicode version.
        pre_tokenize = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        lengths, word_offsets = [], [0]
        for text in texts.to_numpy(False):
            # Treat each invalid UTF-8 byte as a question mark when splitting.
            sanitized = (
                text.decode(errors="surrogateescape").encode(errors="replace").decode()
            )
            lengths += [len(word.encode()) for word, _ in pre_tokenize(sanitized)]
            word_offsets.append(len(lengths))
        ids = self.replay(
            Ragged(Ragged.from_binary(texts).values, counts_to_offsets(lengths))
        )
        return Ragged(ids.values, ids.offsets[word_offsets])

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each id sequence to bytes. Raise IndexError for an out-of-vocabulary id."""
        tokens = self._spelling.take(ids.values)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        token_bytes = Ragged.from_binary(tokens)
        return Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])


def _drop_overlaps(left: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Deduplicate positions. Where pairs overlap, as in `aaa`, keep every other one from the left."""
    left.sort()
    left = left[run_offsets(left)[:-1]]
    overlaps = next_pos[left[:-1]] == left[1:]
    if not overlaps.any():
        return left
    indices = np.arange(len(left))
    run_starts = np.maximum.accumulate(indices * np.append(True, ~overlaps))
    return left[(indices - run_starts) % 2 == 0]
