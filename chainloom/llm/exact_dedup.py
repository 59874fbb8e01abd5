"""Exact deduplication against a persistent digest index of all previously seen texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.llm.documents import doc_id, rank, text_bytes, text_key
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import skew_aware_join
from chainloom.sources import files
from chainloom.sources.warehouse import Warehouse, isolate_write_attempt, quoted

# Matches any run of ASCII whitespace except a single space, which is already normalized.
IRREGULAR_SPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace in `text` with a single space."""
    return F.regexp_replace(text.cast("string"), IRREGULAR_SPACE_PATTERN, " ")


class DigestIndex:
    """A table mapping each distinct text's SHA-256 `digest` to its canonical document, `keep_id`.

    The table is bucketed and sorted by digest. Incoming rows are repartitioned to match its
    buckets for a sort-merge join, so the index itself is never shuffled or rewritten. `buckets`
    defaults to the session's shuffle partition count and only applies when the index is created.
    Concurrent writers are not supported.
    """

    def __init__(
        self, warehouse: Warehouse, name: str = "digests", buckets: int | None = None
    ):
        spark = self._spark = warehouse.spark
        prefix = f"{warehouse.root}/{name}/buckets-"
        if existing := files.glob(spark, f"{prefix}*"):
            buckets = int(existing[0].rpartition("-")[2])
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._table = warehouse.name(name)
        location = f"{prefix}{self._buckets}"
        files.make_folder(spark, location)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS "
            f"LOCATION {quoted(location)}"
        )

    def read(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def merge(self, df: DataFrame, how: str) -> DataFrame:
        """Sort-merge join `df` with the index. The digests in `df` must be unique."""
        repartitioned = df.repartition(self._buckets, "digest")
        return repartitioned.join(self.read().hint("merge"), "digest", how)

    def add(self, df: DataFrame) -> None:
        """Append each new digest with its `doc_id`. The digests in `df` must be unique."""
        new_digests = self.merge(df.select("digest", "doc_id"), "left_anti")
        with isolate_write_attempt(self._spark):
            new_digests.write.insertInto(self._table)


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex, num_batches: int = 2
) -> DataFrame:
    """Add the texts of `docs` to `index`, and flag whether each row should be kept.

    Texts are compared after collapsing whitespace, with null treated as empty. An indexed text
    retains its `keep_id`, and a new text gets the smallest id in its group. A row with a null id
    is kept only if no matching text has an id. Only one copy of a duplicate row is kept. The index
    is updated in `num_batches` batches by ascending id, and rerunning a failed job is idempotent.

    Returns `doc_id`, `keep_id`, the `group_size` within `docs`, `kept`, `text_sha256`, `text_key`.
    """
    digest = F.unhex(F.sha2(collapse_whitespace(text_bytes()), 256)).alias("digest")
    # The row id only breaks ties between duplicate rows, and is stable once materialized.
    sort_key = F.struct(rank(), F.monotonically_increasing_id().alias("row")).alias(
        "place"
    )
    digests = Saved(docs.select(doc_id(), text_key(), digest, sort_key))
    aggregates = F.min("doc_id"), F.min("place"), F.count("*")
    grouped = digests.rows.groupBy("digest").agg(*aggregates)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    # Materialize the groups, or Spark pushes the anti-join below the aggregation and shuffles
    # every copy of a text to the same partition.
    groups = Saved(
        grouped.toDF("digest", "doc_id", "first_place", "group_size"),
        ends=F.percentile_approx("doc_id", quantiles, accuracy=100),
    )
    remaining = groups.rows
    for upper_bound in sorted(set(groups.measures["ends"] or []))[:-1]:
        index.add(remaining.where(F.col("first_place.rank") <= upper_bound))
        remaining = groups.rows.where(F.col("first_place.rank") > upper_bound)
    index.add(remaining)

    indexed_groups = Saved(index.merge(groups.rows.drop("doc_id"), "inner"))
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (
        F.col("place") == F.col("first_place")
    )
    return skew_aware_join(digests, indexed_groups.rows, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        is_canonical.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )
