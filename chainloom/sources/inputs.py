"""Batch and streaming readers that resolve inputs by logical name."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from chainloom.schemas import INPUT_SCHEMAS
from chainloom.sources import files

# Split a large backlog into micro-batches, so a failure loses one batch rather than the whole run.
DEFAULT_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Dataset:
    """Input locations for a job.

    An input is read from `<folder>/<name>.parquet`, a file or a directory, unless `relations` maps
    its name to a table or view in the catalog. Mapping `staged_transactions` makes reports read
    that relation instead of restaging the raw table. Jobs also accept a plain directory path.
    """

    folder: str | None = None
    relations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, data: "Data") -> "Dataset":
        return data if isinstance(data, cls) else cls(str(data))

    def path(self, name: str) -> str:
        if self.folder is None:
            raise ValueError(f"no folder was given for the input {name}")
        return f"{self.folder.rstrip('/')}/{name}.parquet"


Data = Dataset | str


def read_input(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Read the named input as a batch DataFrame."""
    dataset = Dataset.of(data)
    if name in dataset.relations:
        spark.catalog.refreshTable(dataset.relations[name])
        return spark.table(dataset.relations[name])
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(dataset.path(name))


def read_flagged(spark: SparkSession, data: Data) -> DataFrame:
    """Read the addresses flagged by analysts as a single `address` column."""
    return (
        read_input(spark, data, "address_labels")
        .where("label = 'flagged'")
        .select("address")
    )


def stream_input(
    spark: SparkSession, data: Data, name: str, **options: str
) -> DataFrame:
    """Read the named input as a streaming DataFrame, passing `options` to the file source."""
    dataset = Dataset.of(data)
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.options(**options)
    if name in dataset.relations:
        return reader.table(dataset.relations[name])
    path = dataset.path(name)
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file's path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.schema(INPUT_SCHEMAS[name]).parquet(path)
