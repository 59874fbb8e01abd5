"""A byte-level BPE tokenizer backed by the `tokenizers` library and broadcast to executors."""

import json
import os
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chainloom.llm.arrays import Ragged, concat_ragged, counts_to_offsets
from chainloom.llm.pieces import ID_TYPE, PieceCache
from chainloom.llm.tasks import iter_text_ranges


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return a vocabulary path, resolving a relative `name` in `directory` or `TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ.get("TOKENIZER_DIR", ""), name)


class CachedTokenizer:
    """A tokenizer that returns the same ids as `tokenizers`, caching each distinct piece of text.

    Special token strings in the input are encoded as plain text, so documents cannot inject
    special tokens. Invalid UTF-8 bytes are decoded as U+FFFD.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        alters_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("use_regex") is False
            or alters_text
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = config["model"]["vocab"] | special_ids
        self.special_strings = list(special_ids)
        self.size = max(vocab.values()) + 1
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.size, np.int32)
        self._token_bytes[list(vocab.values())] = [len(token) for token in vocab]

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> PieceCache:
        tokenizer = self._library
        token_bytes = self._token_bytes

        def encode_words(words: Sequence[str]) -> list[int]:
            options = {"is_pretokenized": True, "add_special_tokens": False}
            return tokenizer.encode_batch_fast([words], **options)[0].ids

        def encode_pieces(pieces: pa.Array) -> Ragged:
            words = [piece.decode(errors="replace") for piece in pieces.to_numpy(False)]
            ids = np.fromiter(
                chain.from_iterable(map(encode_words, batched(words, 128))), ID_TYPE
            )
            byte_offsets = counts_to_offsets([len(word.encode()) for word in words])
            return Ragged(
                ids, np.searchsorted(counts_to_offsets(token_bytes[ids]), byte_offsets)
            )

        return PieceCache(encode_pieces)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of one or more texts, given as bytes."""
        return concat_ragged(
            list(self._cache.encode([texts[rows] for rows in iter_text_ranges(texts)]))
        )

    def decode(self, ids: list[int]) -> str:
        return self._library.decode(ids, skip_special_tokens=False)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[CachedTokenizer]:
    """Broadcast a tokenizer. Only the driver needs the file; worker caches persist across tasks."""
    return spark.sparkContext.broadcast(CachedTokenizer(path))
