"""Named output tables, stored as external Spark catalog tables under one root directory.

Data files are never overwritten or deleted. New data is written to a new directory, and the catalog
is updated once the write completes. A failed job therefore leaves the table unchanged, and
in-flight reads are unaffected. Directory names include a sequence number, which lets a session
without a persistent metastore recover the current version.

The swap is a single statement, so readers always find the table. An unpartitioned table gets a new
location. The catalog cannot relocate all partitions atomically, so a partitioned table that may be
rebuilt is exposed through a view, which is swapped instead.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainloom.operators import scratch
from chainloom.session import setting
from chainloom.sources import files

PUBLISHED_MARKER = "_PUBLISHED"
FIRST_FOLDER = "00000000-whole"
FOLDER_PROPERTY = "chainloom.folder"
ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"
WRITE_DEFAULTS = {
    # The tables are mostly hex strings, which Spark's default codec compresses poorly.
    "spark.sql.parquet.compression.codec": "zstd",
    # Below this limit, a task keeps one writer open per partition and avoids sorting and spilling.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def isolate_write_attempt(spark: SparkSession) -> AbstractContextManager[None]:
    """Use a random attempt ID so a write does not commit task output left by a killed job."""
    return setting(spark, ATTEMPT_SETTING, str(uuid.uuid4().int % 2**31))


@contextmanager
def write_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that reduce disk usage for wide rows, unless already set."""
    with ExitStack() as stack:
        for key, value in WRITE_DEFAULTS.items():
            if spark.conf.get(key, None) is None:
                stack.enter_context(setting(spark, key, value))
        yield


def _folders_in_use(spark: SparkSession, table_root: str) -> list[str]:
    """Return the folders of the latest full snapshot and any partition updates published since."""
    markers = files.glob(spark, f"{table_root}/*/{PUBLISHED_MARKER}")
    folders = [FIRST_FOLDER, *(marker.split("/")[-2] for marker in markers)]
    latest_snapshot = max(folder for folder in folders if folder.endswith("whole"))
    return [folder for folder in folders if folder >= latest_snapshot]


def _sequence(folder: str) -> int:
    return int(folder.partition("-")[0])


def _find_superseded_paths(spark: SparkSession, table_root: str) -> Iterator[str]:
    """Yield a table's replaced or orphaned folders, and partitions that have a newer version."""
    active_folders = _folders_in_use(spark, table_root)
    for path in files.glob(spark, f"{table_root}/{'[0-9]' * 8}-*{{whole,parts}}"):
        folder = path.rpartition("/")[2]
        if folder not in active_folders and _sequence(folder) <= _sequence(
            active_folders[-1]
        ):
            yield path
    seen_partitions = set()
    for path in (f"{table_root}/{folder}" for folder in reversed(active_folders)):
        for partition in files.glob(spark, f"{path}/*=*/*=*") or files.glob(
            spark, f"{path}/*=*"
        ):
            if partition.removeprefix(path) in seen_partitions:
                yield partition
            seen_partitions.add(partition.removeprefix(path))


class Warehouse:
    """A catalog database whose tables and streaming checkpoints are stored under `root`."""

    def __init__(self, spark: SparkSession, root: str, database: str = "chainloom"):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {quoted(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory, for jobs without one."""
        root = scratch.new_folder(spark, "warehouse")
        return cls(spark, root, f"chainloom_{root[-12:]}")

    def name(self, relation: str) -> str:
        """Return the fully qualified name of a table or view in this warehouse."""
        return f"`{self.database}`.`{relation}`"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def create_view(self, view_name: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view_name)} AS {query}")
        return self.spark.table(self.name(view_name))

    def superseded_folders(self) -> list[str]:
        """List superseded table and partition folders for the warehouse owner to clean up."""
        table_roots = files.glob(self.spark, f"{self.root}/*")
        return [
            path
            for table_root in table_roots
            for path in _find_superseded_paths(self.spark, table_root)
        ]


def rebuild_table(warehouse: Warehouse | None, name: str, df: DataFrame) -> DataFrame:
    """Replace the contents of the named table with `df` and return the stored table."""
    table = Table(
        warehouse or Warehouse.scratch(df.sparkSession), name, df.schema.toDDL()
    )
    table.rebuild(df)
    return table.read()


def collect_dates(column: Column | str) -> Column:
    """Aggregate the distinct dates into an array of ISO strings, for use with `date_filter`."""
    return F.collect_set(column).cast("array<string>")


def date_filter(column: str, dates: Iterable[str]) -> Column:
    """Build a predicate matching the given ISO dates that allows partition pruning."""
    date_literals = ", ".join(f"DATE {quoted(date)}" for date in sorted(dates))
    return F.expr(f"`{column}` IN ({date_literals})") if date_literals else F.lit(False)


class Table:
    """A warehouse table. It starts empty and supports a single writer at a time.

    `schema_ddl` is a DDL string with the partition columns last. Partition values must be valid
    directory names without escaping. An `append_only` table is never rebuilt, so it needs no view
    and can be used as a streaming source.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema_ddl: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        append_only: bool = False,
    ):
        self.spark = warehouse.spark
        self.name = warehouse.name(name)
        # The backing table in the catalog. Same as `name` unless `name` is a view.
        self.stored_name = self.name
        self._warehouse = warehouse
        self._short_name = name
        self._append_only = append_only
        self._has_view = bool(partition_by) and not append_only
        self._root = f"{warehouse.root}/{name}"
        self._columns = schema_ddl
        self._partition_by = list(partition_by)
        self._format = file_format
        self._options = dict(options or {})
        self._newest_seen: str | None = None

    def open(self) -> None:
        """Register published folders missing from the catalog, e.g. from another process."""
        active_folders = _folders_in_use(self.spark, self._root)
        if active_folders[-1] != self._newest_seen:
            registered_folder = self._folder_in_catalog(self.name) or ""
            if registered_folder in active_folders:
                self.stored_name = (
                    self._version(active_folders[0]) if self._has_view else self.name
                )
                # A job may have been killed between writing new partitions and registering them.
                self._register_partitions(self.stored_name, active_folders[0])
            for folder in active_folders:
                if folder > registered_folder:
                    self._point_at(folder)
            self._newest_seen = active_folders[-1]

    def relation(self) -> str:
        """Sync the catalog and return the name to use in SQL queries."""
        self.open()
        return self.name

    def is_new(self) -> bool:
        """Return whether the table has no rows yet."""
        return not files.exists(self.spark, self._root) or self.read().isEmpty()

    def read(self) -> DataFrame:
        """Read the current rows, including appends from other sessions sharing the catalog."""
        self.open()
        self.spark.catalog.refreshTable(self.stored_name)
        return self.spark.table(self.stored_name)

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table, matching columns by name."""
        columns = self.read().columns
        # Micro-batches run in a separate session, and each session caches its own file listings.
        df.sparkSession.catalog.refreshTable(self.stored_name)
        with isolate_write_attempt(df.sparkSession), write_defaults(df.sparkSession):
            df.select(*columns).write.insertInto(self.stored_name)
        self.spark.catalog.refreshTable(self.stored_name)

    def rebuild(self, df: DataFrame) -> None:
        """Replace all rows with `df`, which may be derived from the table itself."""
        self.publish(self.prepare(df))

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Sequence[str]],
        carried: DataFrame | None = None,
    ) -> None:
        """Replace the listed partitions with `df`. Those that receive no rows become empty.

        `carried` holds additional rows to write; see `prepare`.
        """
        self.open()
        folder = self.prepare(df, kind="parts", carried=carried)
        for values in partitions:
            path = "/".join(
                f"{column}={value}" for column, value in zip(self._partition_by, values)
            )
            files.make_folder(self.spark, f"{self._root}/{folder}/{path}")
        self.publish(folder)

    def prepare(
        self, df: DataFrame, kind: str = "whole", carried: DataFrame | None = None
    ) -> str:
        """Stage `df` in a new folder, invisible to readers until published, and return its name.

        The `carried` rows are already partitioned, so they are unioned in without a shuffle.
        """
        if self._append_only:
            raise ValueError(f"{self.name} is append-only")
        self._folder_in_catalog(self.name)
        sequence = _sequence(_folders_in_use(self.spark, self._root)[-1]) + 1
        folder = f"{sequence:08d}-{uuid.uuid4().hex[:8]}-{kind}"
        if self._partition_by:
            # Rebalance to avoid small files and to split large partitions across tasks.
            df = df.hint("rebalance", *self._partition_by)
        if carried is not None:
            df = carried.unionByName(df)
        writer = df.write.format(self._format).options(**self._options)
        with write_defaults(df.sparkSession):
            writer.partitionBy(*self._partition_by).save(f"{self._root}/{folder}")
        return folder

    def publish(self, folder: str) -> None:
        """Mark a staged folder as published and point the table at it."""
        files.touch(self.spark, f"{self._root}/{folder}/{PUBLISHED_MARKER}")
        self._point_at(folder)
        self._newest_seen = folder

    def _folder_in_catalog(self, name: str) -> str | None:
        """Return the folder registered for `name`, if any. Raise if it is not under this root."""
        if not self.spark.catalog.tableExists(name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        root, _, folder = properties.get(FOLDER_PROPERTY, "").rpartition("/")
        if root != self._root:
            raise ValueError(f"{name} exists and does not belong to {self._root}")
        return folder

    def _properties(self, folder: str) -> str:
        return (
            f"TBLPROPERTIES ('{FOLDER_PROPERTY}' = {quoted(f'{self._root}/{folder}')})"
        )

    def _version(self, folder: str) -> str:
        return self._warehouse.name(f"{self._short_name}_v{_sequence(folder):08d}")

    def _point_at(self, folder: str) -> None:
        if folder.endswith("parts"):
            self._register_partitions(self.stored_name, folder, repoint=True)
            kind = "VIEW" if self._has_view else "TABLE"
            self.spark.sql(f"ALTER {kind} {self.name} SET {self._properties(folder)}")
        elif self._has_view:
            self._swap_view(folder)
        elif self._folder_in_catalog(self.name) is None:
            self._create(self.name, folder)
        else:
            self._relocate(folder)

    def _create_version(self, folder: str) -> str:
        """Register a folder as a versioned table, unless an earlier attempt already did."""
        registered_folder = self._folder_in_catalog(
            versioned_table := self._version(folder)
        )
        if registered_folder != folder:
            # These tables are external: dropping one leaves its files in place.
            if registered_folder is not None:
                self.spark.sql(f"DROP TABLE {versioned_table}")
            self._create(versioned_table, folder)
        return versioned_table

    def _swap_view(self, folder: str) -> None:
        is_new_view = self._folder_in_catalog(self.name) is None
        versioned_table = self._create_version(folder)
        query = f"AS SELECT * FROM {versioned_table}"
        properties = self._properties(folder)
        if is_new_view:
            self.spark.sql(f"CREATE VIEW {self.name} {properties} {query}")
        else:
            # CREATE OR REPLACE would drop the view first.
            self.spark.sql(f"ALTER VIEW {self.name} {query}")
            self.spark.sql(f"ALTER VIEW {self.name} SET {properties}")
        self.stored_name = versioned_table
        show_tables_sql = f"SHOW TABLES IN `{self._warehouse.database}`"
        for row in () if is_new_view else self.spark.sql(show_tables_sql).collect():
            table = self._warehouse.name(row.tableName)
            if (
                re.fullmatch(rf"{self._short_name}_v\d{{8}}", row.tableName)
                and table != versioned_table
            ):
                self._folder_in_catalog(table)
                self.spark.sql(f"DROP TABLE {table}")

    def _relocate(self, folder: str) -> None:
        sql = self.spark.sql
        expected_schema = StructType.fromDDL(self._columns).simpleString()
        if self.spark.table(self.name).schema.simpleString() == expected_schema:
            sql(
                f"ALTER TABLE {self.name} SET LOCATION {quoted(f'{self._root}/{folder}')}"
            )
            sql(f"ALTER TABLE {self.name} SET {self._properties(folder)}")
        else:
            # The catalog cannot alter column types. Only in this case is the table briefly missing.
            versioned_table = self._create_version(folder)
            sql(f"DROP TABLE {self.name}")
            sql(f"ALTER TABLE {versioned_table} RENAME TO {self.name}")

    def _create(self, name: str, folder: str) -> None:
        location = f"{self._root}/{folder}"
        files.make_folder(self.spark, location)
        clauses = [f"CREATE TABLE {name} ({self._columns}) USING {self._format}"]
        if self._options:
            pairs = (
                f"{quoted(key)} = {quoted(value)}"
                for key, value in self._options.items()
            )
            clauses.append(f"OPTIONS ({', '.join(pairs)})")
        if self._partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(self._partition_by)})")
        # Set the folder property last so that an interrupted registration is retried.
        clauses += [f"LOCATION {quoted(location)}", self._properties("")]
        self.spark.sql(" ".join(clauses))
        self._register_partitions(name, folder)
        self.spark.sql(f"ALTER TABLE {name} SET {self._properties(folder)}")

    def _register_partitions(
        self, name: str, folder: str, repoint: bool = False
    ) -> None:
        """Add a folder's new partitions to the catalog. If `repoint`, relocate existing ones."""
        if not self._partition_by:
            return
        existing = {
            row.partition for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        pattern = "/".join(f"{column}=*" for column in self._partition_by)
        add_clauses = []
        for path in files.glob(self.spark, f"{self._root}/{folder}/{pattern}"):
            segments = path.split("/")[-len(self._partition_by) :]
            pairs = (segment.split("=") for segment in segments)
            spec = ", ".join(f"{column} = {quoted(value)}" for column, value in pairs)
            if "/".join(segments) not in existing:
                add_clauses.append(f"PARTITION ({spec}) LOCATION {quoted(path)}")
            elif repoint:
                self.spark.sql(
                    f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION {quoted(path)}"
                )
        if add_clauses:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(add_clauses)}"
            )
