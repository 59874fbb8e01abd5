"""Tests for tokenization, BPE merges, range coding and token files, using reference tokenizers."""

import base64
import hashlib
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chainloom.llm import pieces
from chainloom.llm.arrays import Ragged
from chainloom.llm.bpe import BytePairCodec
from chainloom.llm.merge_replay import SPLIT_PATTERN, RankedVocabulary
from chainloom.llm.queries import (
    MULTILINGUAL_RANKS,
    byte_pair_round_trip,
    token_file_contents,
)
from chainloom.llm.range_coder import MAX_ID, CorruptBlock, decode_block, encode_block
from chainloom.llm.token_files import read_token_files, write_token_files
from chainloom.llm.tokenizer import CachedTokenizer, vocabulary_file
from chainloom.session import setting
from tests.llm.corpus import (
    documents,
    mixed_documents,
    generate_text,
    documents_with_invalid_ids,
)
from tests.rows import values

EDGE_CASE_TEXT_LISTS = st.lists(
    st.text("aaast'l1.,  \n\t\x1c\x85\xa0é 　日🙂"), min_size=1, max_size=20
)
CODE_POINT_TEXTS = [f"a{c} b{c}\n\nc {c}  d{c}'s{c}." for c in map(chr, range(0x3100))]


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def as_lists(ids: Ragged) -> list[list[int]]:
    return [ids.values[start:end].tolist() for start, end in pairwise(ids.offsets)]


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return vocabulary_file(MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def tiktoken_ids(ranks_file):
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "x", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def agrees_with_both_libraries(tokenizer_file, library_ids, ranks_file, tiktoken_ids):
    tokenizer = CachedTokenizer(tokenizer_file)
    bpe_cache = pieces.PieceCache(RankedVocabulary(ranks_file).encode)

    def assert_ids_match(texts: list[str]) -> None:
        column = pa.array(texts, pa.binary())
        assert as_lists(tokenizer.encode(column)) == list(map(library_ids, texts))
        assert as_lists(*bpe_cache.encode([column])) == list(map(tiktoken_ids, texts))

    return assert_ids_match


@settings(max_examples=200)
@given(EDGE_CASE_TEXT_LISTS)
def test_splitting_and_caching_preserve_token_ids(agrees_with_both_libraries, texts):
    agrees_with_both_libraries(texts)


def test_splitting_preserves_token_ids_across_code_points(agrees_with_both_libraries):
    agrees_with_both_libraries(CODE_POINT_TEXTS)


def test_cache_resets_when_full(tokenizer_file, library_ids, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_SLOTS", 64)
    monkeypatch.setattr(pieces, "MAX_PIECES", 48)
    tokenizer = CachedTokenizer(tokenizer_file)
    for text in (generate_text(seed, 30, vocabulary=100) for seed in range(9)):
        assert as_lists(tokenizer.encode(pa.array([text], pa.binary()))) == [
            library_ids(text)
        ]


def test_merge_replay_matches_tiktoken_and_round_trips(spark, corpus, tiktoken_ids):
    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        payloads = pack_ids(ids := tiktoken_ids(text)), (text or "").encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    actual = byte_pair_round_trip(spark, corpus)
    assert values(actual, *actual.columns) == sorted(
        build_expected_row(*doc) for doc in mixed_documents()
    )


def test_invalid_utf8_duplicates_and_nulls_round_trip_without_lexicon(
    spark, ranks_file
):
    codec = BytePairCodec(spark, ranks_file)
    # Deliberately invalid UTF-8.
    rows = [(1, b"a\xff\xc3 b"), (1, b"a\xff\xc3 b"), (None, None)]
    encoded = codec.encode(
        spark.createDataFrame(rows, "doc_id int, text binary"), lexicon_pieces=0
    )
    assert values(encoded, "doc_id", codec.decode("ids")) == [(None, b""), *rows[:2]]


@pytest.mark.parametrize("size", [1, 2, 511, 513, 70_000])
@pytest.mark.parametrize("highest", [0, 3, MAX_ID])
def test_block_encoding_round_trips(size, highest):
    ids = np.random.default_rng(size).integers(0, highest + 1, size)
    assert (decode_block(encode_block(ids)) == ids).all()


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)

    def bits_per_id(ids: np.ndarray) -> float:
        return 8 * len(encode_block(ids)) / len(ids)

    assert bits_per_id(rng.geometric(0.5, 200_000)) < 2.4
    order1_ids = np.resize(rng.permutation(251), 200_000)
    order2_ids = np.resize(rng.integers(0, 64, 601), 200_000)
    assert (
        bits_per_id(order1_ids) < 0.5 < 7.9 < bits_per_id(rng.permutation(order1_ids))
    )
    assert (
        bits_per_id(order2_ids) < 2.5 < 5.8 < bits_per_id(rng.permutation(order2_ids))
    )


@pytest.mark.parametrize("at", [0, 5, 9, 40, -1])
def test_rejects_corrupt_block(at):
    block = bytearray(encode_block(np.arange(100)))
    block[at] ^= 1
    with pytest.raises(CorruptBlock):
        decode_block(bytes(block))


def test_token_files_store_reference_token_ids_in_order(spark, corpus, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(mixed_documents()):
        ids = [*library_ids(text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_ids(ids))))
        start += len(ids)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = token_file_contents(spark, corpus)
    assert values(actual, *actual.columns) == expected


def test_small_blocks_with_duplicate_rows_and_null_ids(
    spark, tmp_path, tokenizer_file, library_ids
):
    rows = documents_with_invalid_ids()
    path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows), path, tokenizer_file, end_id=7, block_tokens=100
    )
    assert spark.read.parquet(path).count() > 3
    stored = read_token_files(spark, path)
    assert [doc_id for _, doc_id in values(stored, "start", "doc_id")] == [
        1,
        1,
        1,
        2,
        *[None] * 3,
    ]
    assert values(stored, "ids") == sorted(
        pack_ids([*library_ids(text), 7]) for _, text in rows
    )
