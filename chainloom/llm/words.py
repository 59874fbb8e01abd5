"""Vectorised word hashing for batches of texts."""

import string

import numpy as np

from chainloom.llm.arrays import Ragged, counts_to_offsets, concat_ranges

WHITESPACE = b" \t\n\v\f\r"
_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

# Tables for `bytes.translate` that map word separators to spaces.
WHITESPACE_TABLE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
CASE_FOLD_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _PUNCTUATION,
    string.ascii_lowercase.encode() + b" " * len(_PUNCTUATION),
)

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which each output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)


def find_word_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of non-space bytes."""
    in_word = np.zeros(len(text) + 2, bool)
    np.not_equal(np.frombuffer(text, np.uint8), ord(" "), out=in_word[1:-1])
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[0::2], boundaries[1::2]


class Words:
    """The words in a batch of texts, normalised with `translation_table`."""

    def __init__(self, texts: list[bytes], translation_table: bytes):
        buffer = b" ".join([*texts, b" " * 8]).translate(translation_table)
        self._starts, ends = find_word_boundaries(buffer)
        self._lengths = ends - self._starts
        self._eights = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
        self._heads = self._chunks(self._starts, self._lengths)
        # Index of each text's first word in the flattened word arrays.
        self.offsets = self._starts.searchsorted(
            counts_to_offsets([len(text) + 1 for text in texts])
        )

    def _chunks(self, byte_offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return self._eights[byte_offsets] & _PREFIX_MASKS.take(bytes_left, mode="clip")

    def heads(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most eight) of each word as an integer."""
        return self._heads & _PREFIX_MASKS[size]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self._heads + self._lengths.view(np.uint64) * GOLDEN_RATIO_64)
        long_words = np.flatnonzero(self._lengths > 8)
        tail_chunk_counts = (self._lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_chunk_counts)
        chunk_offsets = 8 * concat_ranges(
            np.ones_like(tail_chunk_counts), tail_chunk_counts
        )
        bytes_left = self._lengths[word_indices] - chunk_offsets
        tails = self._chunks(self._starts[word_indices] + chunk_offsets, bytes_left)
        np.add.at(
            hashes,
            word_indices,
            mix64(tails + bytes_left.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes


def hash_words(texts: list[bytes], translation_table: bytes) -> Ragged:
    """Return the word hashes for each text."""
    words = Words(texts, translation_table)
    return Ragged(words.hashes(), words.offsets)
