"""Key filters that use a scan to separate the few wide rows that need a shuffle from the rest."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chainloom.operators.scratch import Saved

# Maximum number of 64-bit words in a filter, which bounds its broadcast size.
FILTER_WORDS = 2**19


def _word(key: Column) -> Column:
    return F.pmod(key, F.lit(FILTER_WORDS))


def _bits(key: Column) -> Column:
    bit_positions = (
        F.shiftright(key, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def find_duplicate_keys(
    df: DataFrame, key: Column, observation: Observation | None = None
) -> DataFrame:
    """Return the duplicated values of `key`. `observation` records the total input row count."""
    counts_df = df.groupBy(key.alias("key")).count()
    if observation is not None:
        counts_df = counts_df.observe(
            observation, F.coalesce(F.sum("count"), F.lit(0)).alias("rows")
        )
    return counts_df.where("count > 1").select("key")


class KeyFilter:
    """A Bloom filter built from a single-column DataFrame of 64-bit hashes.

    It has no false negatives. The false positive rate grows with the number of hashes.
    """

    def __init__(self, hashes_df: DataFrame):
        key = F.col("key")
        keys_by_word = hashes_df.toDF("key").groupBy(_word(key).alias("_word"))
        self.words = Saved(keys_by_word.agg(F.bit_or(_bits(key)).alias("_bits")))

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` on the hash `key` into possible matches and definite non-matches."""
        joined_df = df.join(
            F.broadcast(self.words.rows), _word(key) == F.col("_word"), "left"
        )
        might_contain = F.col("_bits").bitwiseAND(_bits(key)).eqNullSafe(_bits(key))
        return tuple(
            joined_df.where(condition).drop("_word", "_bits")
            for condition in (might_contain, ~might_contain)
        )
