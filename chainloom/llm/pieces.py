"""Cache tokenization so that each distinct piece of text is encoded only once.

Byte-level BPE pre-tokenizes text with a regex and encodes each match separately. Some positions
are match boundaries regardless of context. Splitting there gives pieces, mostly single words,
whose token ids are context-independent, and a small set of pieces repeats very often in a corpus.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from chainloom.llm.arrays import Ragged, counts_to_offsets, concat_ranges
from chainloom.llm.words import GOLDEN_RATIO_64

# Token ids are little-endian unsigned 32-bit integers, in arrays and in binary columns.
ID_TYPE = "<u4"
# Pieces up to this many bytes are used directly as cache keys. Longer ones are rare and not cached.
KEY_BYTES = 15
# Maximum number of hash table slots, at 24 bytes each. Must be a power of two.
MAX_SLOTS = 2**21
MAX_PIECES = 3 * MAX_SLOTS // 4

_KEY_MASKS = np.tril(np.full((KEY_BYTES + 2, 16), 255, np.uint8), -1).view(np.uint64)

# Distinct pieces and their token ids.
Lexicon = tuple[pa.Array, Ragged]


def split_pieces(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Split `texts` into pieces, and return the pieces with each text's offset into them.

    A piece starts where whitespace begins, and at a punctuation mark after an ASCII letter.
    """
    data, text_offsets = Ragged.from_binary(texts)
    is_space = (data == ord(" ")) | (data - ord("\t") < 5)
    is_letter = (data | 32) - ord("a") < 26
    is_punctuation = data - ord("!") < 15
    # Matches the second-to-last byte of every non-ASCII whitespace character.
    maybe_unicode_space = (
        (data == 0xC2) | (data == 0x9A) | (data == 0x80) | (data == 0x81)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[2:] &= ~maybe_unicode_space[:-1]
    is_boundary[1:-1] |= is_punctuation[1:] & is_letter[:-1]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return Ragged(data, offsets), np.searchsorted(offsets, text_offsets)


def _build_cache_keys(pieces: Ragged) -> np.ndarray:
    """Build a key of two uint64s per piece: its leading bytes, with its length in the last byte."""
    padded = np.concatenate([pieces.values, np.zeros(16, np.uint8)])
    byte_windows = np.ndarray(len(pieces.values), "V16", padded, strides=(1,))
    lengths = np.minimum(pieces.counts, KEY_BYTES + 1)
    keys = byte_windows[pieces.offsets[:-1]].view(np.uint64).reshape(-1, 2)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, KEY_BYTES] = lengths
    return keys


class PieceCache:
    """Encodes texts, calling `encode_pieces` only on cache misses.

    The cache is a bounded hash table with vectorized lookups. Once full, it is cleared and
    repopulated from `lexicon`. Its contents affect only performance, never the token ids.
    """

    def __init__(
        self,
        encode_pieces: Callable[[pa.Array], Ragged],
        lexicon: Lexicon | None = None,
    ):
        self._encode_pieces = encode_pieces
        self._lexicon = lexicon
        self._reset()

    def _reset(self) -> None:
        # Each slot holds a key followed by a packed value: pool offset * 16 + token count.
        self._slots = np.zeros((2, 3), np.uint64)
        self._pool = np.empty(0, ID_TYPE)
        self._pieces = self._pooled = 0
        if self._lexicon:
            self._learn(*self._lexicon)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probe for each key's matching or first empty slot, and return its index and value."""

        def is_collision(slots: np.ndarray, probe_keys: np.ndarray) -> np.ndarray:
            key_differs = (slots[:, 0] != probe_keys[:, 0]) | (
                slots[:, 1] != probe_keys[:, 1]
            )
            return key_differs & (slots[:, 2] != 0)

        hashes = keys[:, 0] * GOLDEN_RATIO_64 + keys[:, 1]
        slot_mask = len(self._slots) - 1
        indices = (
            ((hashes ^ (hashes >> 32)) * GOLDEN_RATIO_64)
            >> (64 - slot_mask.bit_length())
        ).view(np.int64)
        slots = self._slots.take(indices, axis=0)
        values = slots[:, 2].astype(np.int64)
        pending = np.flatnonzero(is_collision(slots, keys))
        step = 1
        while pending.size:
            indices[pending] = next_indices = (indices[pending] + step) & slot_mask
            slots = self._slots.take(next_indices, axis=0)
            values[pending] = slots[:, 2]
            pending = pending[is_collision(slots, keys.take(pending, axis=0))]
            step += 1
        return indices, values

    def _learn(self, pieces: pa.Array, ids: Ragged) -> np.ndarray:
        """Cache the token ids of new, distinct pieces, and return their offsets in the pool."""
        base_offset, self._pooled = self._pooled, self._pooled + len(ids.values)
        if self._pooled > len(self._pool):
            self._pool = np.pad(
                self._pool[:base_offset], (0, self._pooled * 5 // 4 - base_offset)
            )
        self._pool[base_offset : self._pooled] = ids.values
        starts = base_offset + ids.offsets[:-1]
        piece_bytes = Ragged.from_binary(pieces)
        entries = np.column_stack(
            [_build_cache_keys(piece_bytes), (starts * 16 + ids.counts).view(np.uint64)]
        )
        entries = entries[piece_bytes.counts <= KEY_BYTES][: MAX_PIECES - self._pieces]
        self._pieces += len(entries)
        capacity = len(self._slots)
        while capacity < min(2 * self._pieces, MAX_SLOTS):
            capacity = min(4 * capacity, MAX_SLOTS)
        if capacity > len(self._slots):
            old_slots, self._slots = self._slots, np.zeros((capacity, 3), np.uint64)
            for chunk in np.array_split(old_slots, 16):
                self._insert(chunk[chunk[:, 2] != 0])
        self._insert(entries)
        return starts

    def _insert(self, entries: np.ndarray) -> None:
        while len(entries):
            free_slots, first_indices = np.unique(
                self._find(entries)[0], return_index=True
            )
            self._slots[free_slots] = entries[first_indices]
            entries = np.delete(entries, first_indices, axis=0)

    def encode(self, batches: Sequence[pa.Array]) -> Iterator[Ragged]:
        """Yield the token ids for each batch of texts, encoding all cache misses in one call."""
        if self._pieces >= MAX_PIECES or self._pooled > KEY_BYTES * MAX_PIECES:
            self._reset()
        lookups, uncached = [], []
        for texts in batches:
            pieces, text_offsets = split_pieces(texts)
            values = self._find(_build_cache_keys(pieces))[1]
            misses = np.flatnonzero(values == 0)
            lookups.append((values, misses, text_offsets))
            uncached.append(pieces.to_binary().take(misses))
        new_pieces = pa.concat_arrays(uncached).dictionary_encode()
        new_ids = self._encode_pieces(new_pieces.dictionary)
        new_starts = self._learn(new_pieces.dictionary, new_ids)
        new_counts = new_ids.counts
        indices_by_batch = np.split(
            new_pieces.indices.to_numpy(), np.cumsum([len(chunk) for chunk in uncached])
        )
        for (values, misses, text_offsets), indices in zip(lookups, indices_by_batch):
            starts, counts = values >> 4, values & 15
            starts[misses], counts[misses] = new_starts[indices], new_counts[indices]
            yield Ragged(
                self._pool.take(concat_ranges(starts, counts)),
                counts_to_offsets(counts)[text_offsets],
            )
