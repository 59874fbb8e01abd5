"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Writing a table truncates lineage in a way that survives the loss of any executor, and it gives
the optimizer the table's actual size instead of an estimate compounded through earlier joins.
"""

import copy
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chainloom.session import setting
from chainloom.sources import files

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list["Saved"] | None] = ContextVar("scratch_scope", default=None)


def new_folder(spark: SparkSession, kind: str) -> str:
    """An unused path under `spark.checkpoint.dir`, which only a local session may leave unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="chainloom-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/chainloom/{kind}-{uuid.uuid4().hex}"


class Saved:
    """A DataFrame computed once and materialized in a new scratch directory.

    `rows` reads it back. `count` and the named aggregates in `measures` are observed during the
    write, so they need no extra Spark job.
    """

    def __init__(self, df: DataFrame, **measures: Column):
        spark = self._spark = df.sparkSession
        self._folder = new_folder(spark, "step")
        if (scope := _scope.get()) is not None:
            scope.append(self)
        observation = Observation()
        agg_exprs = [aggregate.alias(name) for name, aggregate in measures.items()]
        observed_df = df.observe(observation, F.count("*").alias("_count"), *agg_exprs)
        # This job's shuffle files are not reused, and would otherwise remain until the next GC.
        with setting(spark, REMOVE_SHUFFLES, "true"):
            observed_df.write.parquet(self._folder)
        self.measures = observation.get
        self.count: int = self.measures.pop("_count")
        self.rows = spark.read.schema(df.schema).parquet(self._folder)

    def where(self, condition: Column | str) -> "Saved":
        """Return a filtered view of the same table. Its `count` is only an upper bound."""
        filtered = copy.copy(self)
        filtered.rows = self.rows.where(condition)
        return filtered

    def discard(self) -> None:
        """Delete this table's scratch directory. `rows` cannot be read afterwards."""
        file_system, path = files.resolve(self._spark, self._folder)
        file_system.delete(path, True)


@contextmanager
def scratch_scope() -> Iterator[list[Saved]]:
    """Delete every scratch table created in this context on exit.

    Tables added to the yielded list are retained and transferred to the parent scope.
    """
    retained_tables: list[Saved] = []
    created_tables: list[Saved] = []
    token = _scope.set(created_tables)
    try:
        yield retained_tables
    finally:
        _scope.reset(token)
        if (parent_scope := _scope.get()) is not None:
            parent_scope.extend(retained_tables)
        for table in created_tables:
            if table not in retained_tables:
                table.discard()
