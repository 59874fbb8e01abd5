"""Fault injection helpers for the streaming tests."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter


@contextmanager
def crash_before_commit() -> Iterator[None]:
    """Make a stream started in this context write one batch, then fail before committing it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("staged crash")

        return original_foreach_batch(writer, process_and_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        with pytest.raises(StreamingQueryException, match="RuntimeError: staged crash"):
            yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite the files with zeros so that any job reading them fails."""
    contents = {path: path.read_bytes() for path in files}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)
