"""End-to-end tests for the corpus CLI."""

import pyarrow.parquet as pq
import pytest

from chainloom.llm import commands
from tests.llm.corpus import Document, documents_to_arrow
from tests.rows import values


@pytest.fixture
def run(spark, tmp_path_factory, monkeypatch):
    monkeypatch.setattr(commands, "open_session", lambda *_: spark)

    def run_command(rows: list[Document], *args: object):
        data_dir = tmp_path_factory.mktemp("command")
        pq.write_table(documents_to_arrow(rows), data_dir / "documents.parquet")
        commands.main(
            list(map(str, [*args, "--data", data_dir, "--output", data_dir / "out"]))
        )
        return spark.read.parquet(str(data_dir / "out"))

    return run_command


def test_later_batch_is_deduplicated_against_existing_index(run, tmp_path):
    options = "exact-dedup", "--warehouse", tmp_path
    assert values(run([(5, "old"), (6, "old")], *options), "doc_id") == [5]
    assert values(run([(1, "old"), (2, "new")], *options), "doc_id", "rank") == [
        (2, "extra")
    ]


def test_second_policy_reuses_ledger(run, tmp_path):
    rows = [
        (1, " ".join(f"word{letter}" for letter in "abcdefghijklmnopqrstuvwxyz")),
        (2, "short"),
    ]
    options = "quality", "--ledger", tmp_path / "ledger"
    assert values(run(rows, *options), "doc_id") == [1]
    assert run(rows, *options, "--policy", 3).isEmpty()


def test_vocabulary_option_accepts_file_path(run, tokenizer_file, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    packed = run(
        [(1, "a b c d e")], "pack", "--window", 4, "--vocabulary", tokenizer_file
    )
    assert list(map(len, values(packed, "ids"))) == [16, 16]
