"""Document table conventions, and helpers for joining filter results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainloom.sources.inputs import Data, Dataset

LAST_RANK = 2**63 - 1
UNNUMBERED_BITS = 40
# Composite key that identifies documents even when their ids are null or duplicated.
ROW_KEY = ["rank", "text_key"]


def read_table(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `conversations` table, including any extra columns."""
    dataset = Dataset.of(data)
    if name in dataset.relations:
        return spark.table(dataset.relations[name])
    return spark.read.parquet(dataset.path(name))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def text_key() -> Column:
    return F.xxhash64(text_bytes()).alias("text_key")


def rank(text_key_col: str | None = None) -> Column:
    """Return a document's sort key: its id, or a value near the top of the range if the id is null.

    That value is derived from `text_key`, which tables without text provide in `text_key_col`.
    """
    hash_offset = F.shiftrightunsigned(text_key_col or text_key(), 64 - UNNUMBERED_BITS)
    return F.coalesce(doc_id(), LAST_RANK - hash_offset).alias("rank")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the row key, nesting the input columns in a `document` struct to avoid name clashes."""
    return docs.select(rank(), text_key(), F.struct("*").alias("document"))


def keep_documents(docs: DataFrame, keep_df: DataFrame) -> DataFrame:
    """Return the deduplicated rows of `docs` whose `doc_id` and `text_key` are in `keep_df`."""
    # Unlike dropDuplicates, this keeps rows intact. Each task deduplicates locally first.
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("rank"))
    deduplicated = with_row_key(docs).withColumn("copy", row_number).where("copy = 1")
    keep_keys = keep_df.select(rank("text_key"), "text_key")
    return deduplicated.join(keep_keys, ROW_KEY, "left_semi").select("document.*")
