"""Running numpy and Arrow code inside Spark's tasks, on portions of bounded size."""

import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainloom.llm.arrays import Ragged, run_offsets

# The arrays made from so much text stay in the processor's cache.
SLICE_BYTES = 2**18
# Spark's default of 64 MB is held several times over, outside the heap and in the worker.
BATCH_BYTES = 2**22
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Defaults for the Python workers, which `spark.executorEnv` overrides. A task has one core, and
# makes the same short-lived arrays for every portion. Handing their pages back to the system each
# time can cost more than the work, so numpy and Arrow share one heap that keeps 32 MB of them.
WORKER_ENVIRONMENT = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(2**23),
    "MALLOC_TRIM_THRESHOLD_": str(2**25),
    "NUMPY_MADVISE_HUGEPAGE": "0",
    "TOKENIZERS_PARALLELISM": "false",
}

Batches = Iterator[pa.RecordBatch]


@cache
def _prepare_workers(context: SparkContext) -> None:
    """Send the executors their settings and the library, which they need not have installed."""
    context.environment = WORKER_ENVIRONMENT | context.environment
    package = Path(__file__).parents[1]
    archive = Path(
        SparkFiles.getRootDirectory(), uuid.uuid4().hex, f"{package.name}-tasks.zip"
    )
    archive.parent.mkdir()
    with zipfile.ZipFile(archive, "w") as modules:
        for module in package.rglob("*.py"):
            modules.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    context.addPyFile(str(archive))


def _prepare_session(spark: SparkSession) -> None:
    """Get a session ready for Python tasks. A batch size that it has chosen itself stays."""
    _prepare_workers(spark.sparkContext)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def map_columns(
    rows: DataFrame, work: Callable[[Batches], Iterable[Sequence]], columns: str
) -> DataFrame:
    """Run `work` on each task's Arrow batches. It yields one array or list for each column."""
    _prepare_session(rows.sparkSession)
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Batches) -> Batches:
        yield from (
            pa.record_batch(list(values), schema=arrow_schema)
            for values in work(batches)
        )
        # The worker lives on, beside later stages that need the memory.
        pa.default_memory_pool().release_unused()

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def map_rows(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], columns: str
) -> DataFrame:
    """Run `work` on each task's stream of row tuples, which travel in Arrow batches."""

    def size(row: tuple) -> int:
        return sum(
            len(value) + 32 if isinstance(value, bytes | str) else 32 for value in row
        )

    def run(batches: Batches) -> Iterator[Sequence]:
        return (
            zip(*made)
            for made in chunk_by_size(work(iter_rows(batches)), size, BATCH_BYTES)
        )

    run.__name__ = work.__name__
    return map_columns(rows, run, columns)


def make_arrow_udf(
    spark: SparkSession, work: Callable[..., pa.Array], sql_type: str
) -> Callable[..., Column]:
    """A function from Arrow arrays to an Arrow array, for use in column expressions."""
    _prepare_session(spark)
    return F.arrow_udf(work, sql_type)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Python tuples, converted a few at a time."""
    for batch in batches:
        for first in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(first, 256).columns)
            )


def iter_text_ranges(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Ranges of whole texts with about `limit` bytes each."""
    starts = Ragged.from_binary(texts).offsets[:-1]
    return (
        slice(*bounds) for bounds in pairwise(run_offsets(starts // limit).tolist())
    )


def slice_batches(batches: Batches, limit: int = SLICE_BYTES) -> Batches:
    """Cut batches so that their last column, of bytes, has about `limit` in each."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_ranges(batch.columns[-1], limit)
    )


def chunk_by_size[T](
    items: Iterable[T], size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Consecutive items in lists, each closed as soon as its sizes reach `limit`."""
    held, total = [], 0
    for item in items:
        held.append(item)
        total += size(item)
        if total >= limit:
            yield held
            held, total = [], 0
    if held:
        yield held
