"""An adaptive, context-mixing range coder for one block of token ids.

Three models predict each id. Order 0 uses the frequencies of the ids seen so far. Orders 1 and 2
each predict the id that recently followed the previous one or two ids, with a confidence score.
The predictions are mixed linearly, using weights learned for each combination of confidences, and
the mixture drives arithmetic coding. Only integer arithmetic is used, so blocks are portable
across machines.

A block is split into lanes that advance in lockstep, so numpy codes one id from every lane per
step. The lanes share the models, which are reset for each block.

Layout (little-endian): magic; CRC-32 of the remaining bytes; number of ids; CRC-32 of the ids;
alphabet size in bytes; the alphabet, a deflated bitmap of the ids present; 64 bits of code per
lane; then 32-bit words in the order the lanes consume them during renormalization.
"""

import struct
import zlib

import numpy as np

from chainloom.llm.pieces import ID_TYPE

MAGIC = b"CMR1"
HEADER = struct.Struct("<III")
LANE_LENGTH = 512
# Probabilities are fixed-point: integer multiples of 2^-30.
PRECISION = 30
MAX_ID = 2**20 - 1
_WORD_MASK = 2**32 - 1


class CorruptBlock(ValueError):
    """Raised when a block fails checksum validation."""


class _Mixture:
    """The context-mixing model for one block. Call `predict`, then `observe`, once per step."""

    def __init__(self, alphabet_size: int, lanes: int):
        self._order0_bits = max(12, alphabet_size.bit_length() + 3)
        self._order2_bits = min(20, 6 + lanes.bit_length())
        # Order-1 contexts, then hashed order-2 contexts. Each entry is symbol * 8 + confidence.
        self._successors = np.zeros(alphabet_size + 2**self._order2_bits, np.int32)
        self._contexts = np.zeros((2, lanes), np.intp)
        self._contexts[1] = alphabet_size
        self._previous = np.zeros(lanes, np.int32)
        self._counts = np.ones(alphabet_size, np.int64)
        # Per state: how often neither order was correct, only order 1, only order 2, or both.
        self._tallies = np.tile(np.array([8, 1, 1, 0]), (128, 1))
        self._unlearnt: list[tuple[np.ndarray, np.ndarray]] = []
        self._learnt_steps = 0
        self._reweigh()

    def _reweigh(self) -> None:
        """Update the order-0 frequencies and mixing weights from the buffered observations."""
        for symbols, outcomes in self._unlearnt:
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._tallies += np.bincount(
                outcomes, minlength=self._tallies.size
            ).reshape(-1, 4)
        self._learnt_steps += len(self._unlearnt)
        self._unlearnt = []
        free_mass = 2**self._order0_bits - len(self._counts)
        self._sizes = (1 + self._counts * free_mass // self._counts.sum()).astype(
            np.int32
        )
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._symbol_at = None
        neither, order1_only, order2_only, both = self._tallies.T
        hits = np.array([neither, order1_only, order2_only + both])
        weights = hits * (2 ** (PRECISION - self._order0_bits) - 1) // hits.sum(axis=0)
        weights[0] += 1
        weights[1:] <<= self._order0_bits
        self._weights = weights.astype(np.int32)

    def predict(self) -> None:
        entries = self._successors.take(self._contexts)
        self._guesses, self._confidence = entries >> 3, entries & 7
        orders_agree = self._guesses[0] == self._guesses[1]
        self._states = self._confidence[0] * 16 + self._confidence[1] * 2 + orders_agree
        weights = self._weights.take(self._states, axis=1)
        self._scale, self._spikes = weights[0], weights[1:]

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain `targets`."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        # Subtract the order-1 and order-2 mass below each target to get its order-0 position.
        offsets = targets - self._scale * self._starts.take(self._guesses)
        swapped = self._guesses[1] < self._guesses[0]
        offsets[0] -= self._spikes[1] * swapped
        offsets[1] -= self._spikes[0] * ~swapped
        mass_below = np.minimum(offsets & ~(offsets >> 31), self._spikes)
        return self._symbol_at.take(
            (targets - mass_below[0] - mass_below[1]) // self._scale
        )

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the models with each lane's next symbol and return its interval start and size."""
        # All-ones or all-zeros masks for branchless selection.
        errors = self._guesses - symbols
        below_mask = errors >> 31
        hit_mask = ~(below_mask | (-errors >> 31))
        mass_below = self._spikes & below_mask
        hit_mass = self._spikes & hit_mask
        indices = symbols.astype(np.intp)
        start = self._scale * self._starts.take(indices) + mass_below[0] + mass_below[1]
        size = self._scale * self._sizes.take(indices) + hit_mass[0] + hit_mass[1]

        # A hit adds 3 confidence (capped at 7) and a miss subtracts 1. A miss at zero confidence
        # replaces the prediction.
        confidence = self._confidence - 1 + (hit_mask & 4)
        successors = self._guesses - (errors & (confidence >> 31))
        self._successors.put(self._contexts, successors * 8 + confidence.clip(0, 7))
        bigram_hash = (self._previous * 40503 + symbols).view(np.uint32) * 0x9E3779B1
        self._contexts[0] = indices
        self._contexts[1] = (bigram_hash >> (32 - self._order2_bits)) + len(
            self._counts
        )
        self._previous = symbols
        self._unlearnt.append(
            (symbols, self._states * 4 + (hit_mask[0] & 1) + (hit_mask[1] & 2))
        )
        if len(self._unlearnt) >= self._learnt_steps:
            self._reweigh()
        return start.astype(np.uint64), size.astype(np.uint64)


def _grid_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps for a block of `n_ids` ids."""
    return -(-n_ids // LANE_LENGTH), min(n_ids, LANE_LENGTH)


def _encode(symbols: np.ndarray, alphabet_size: int) -> bytes:
    lanes, steps = _grid_shape(len(symbols))
    padded = np.pad(symbols, (0, lanes * steps - len(symbols)), "edge")
    model = _Mixture(alphabet_size, lanes)
    width = np.full(lanes, 2**64 - 1, np.uint64)
    # The two pending words of each lane's lower bound, with headroom for carries.
    high, low = np.zeros((2, lanes), np.uint64)
    shifted_words = []
    for row in np.ascontiguousarray(padded.reshape(lanes, steps).T):
        model.predict()
        start, size = model.observe(row)
        unit = width >> PRECISION
        start *= unit
        high += start >> 32
        low += start & _WORD_MASK
        width = size * unit
        renorm_lanes = (width <= _WORD_MASK).nonzero()[0]
        shifted_words.append((renorm_lanes, high[renorm_lanes]))
        high[renorm_lanes], low[renorm_lanes] = low[renorm_lanes], 0
        width[renorm_lanes] <<= 32
    # The backward pass propagates carries and places each word where the decoder will read it.
    words = []
    for renorm_lanes, prev_high in reversed(shifted_words):
        low_words = low[renorm_lanes]
        words.append(low_words.astype("<u4"))
        high[renorm_lanes], low[renorm_lanes] = prev_high, high[renorm_lanes] + (
            low_words >> 32
        )
    return b"".join([((high << 32) + low).astype("<u8"), *reversed(words)])


def _decode(encoded: memoryview, n_ids: int, alphabet_size: int) -> np.ndarray:
    lanes, steps = _grid_shape(n_ids)
    model = _Mixture(alphabet_size, lanes)
    width = np.full(lanes, 2**64 - 1, np.uint64)
    value = np.frombuffer(encoded, "<u8", lanes).astype(np.uint64)
    words = np.frombuffer(encoded[8 * lanes :], "<u4")
    symbols = np.empty((steps, lanes), np.int32)
    for row in symbols:
        model.predict()
        unit = width >> PRECISION
        row[:] = model.symbols_at((value // unit).astype(np.int32))
        start, size = model.observe(row)
        value -= start * unit
        width = size * unit
        renorm_lanes = (width <= _WORD_MASK).nonzero()[0]
        value[renorm_lanes] = value[renorm_lanes] << 32 | words[: len(renorm_lanes)]
        width[renorm_lanes] <<= 32
        words = words[len(renorm_lanes) :]
    return symbols.T.ravel()[:n_ids]


def _checksum(data) -> bytes:
    return zlib.crc32(data).to_bytes(4, "little")


def encode_block(ids: np.ndarray) -> bytes:
    """Encode one or more token ids as a self-contained, checksummed block."""
    if not len(ids) or not 0 <= ids.min() <= ids.max() <= MAX_ID:
        raise ValueError(f"a block takes one or more ids from 0 to {MAX_ID}")
    ids = np.ascontiguousarray(ids, ID_TYPE)
    is_present = np.zeros(ids.max() + 1, bool)
    is_present[ids] = True
    id_to_symbol = np.cumsum(is_present, dtype=np.int32) - 1
    alphabet = zlib.compress(np.packbits(is_present))
    header = HEADER.pack(len(ids), zlib.crc32(ids), len(alphabet))
    body = header + alphabet + _encode(id_to_symbol[ids], int(id_to_symbol[-1]) + 1)
    return MAGIC + _checksum(body) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block's token ids. Raises `CorruptBlock` on a magic or checksum mismatch."""
    body = memoryview(block)[8:]
    if block[:8] != MAGIC + _checksum(body):
        raise CorruptBlock("a token block is damaged, or not of this format")
    n_ids, ids_crc32, alphabet_bytes = HEADER.unpack_from(body)
    bitmap = zlib.decompress(body[HEADER.size : HEADER.size + alphabet_bytes])
    alphabet = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))).astype(
        ID_TYPE
    )
    ids = alphabet[_decode(body[HEADER.size + alphabet_bytes :], n_ids, len(alphabet))]
    if zlib.crc32(ids) != ids_crc32:
        raise CorruptBlock("a token block decodes to other ids than were written")
    return ids
