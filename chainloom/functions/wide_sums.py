"""Exact sums of 256-bit words, which no Spark numeric type can represent exactly.

Each word is split into 32-bit limbs. Each limb is summed separately as a decimal, with headroom
for 10^17 rows, and carries are propagated once, when the total is formatted as a string.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LIMBS, LIMB_CHARS = 8, 8
# The total is formatted in groups of nine digits. Eleven groups hold any possible sum.
GROUP_DIGITS, GROUPS = 9, 11
GROUP_BASE = 10**GROUP_DIGITS
INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def split_into_limbs(word: Column) -> list[Column]:
    """Split a word of 64 hex digits into limbs, least significant first."""
    starts = range(LIMBS * LIMB_CHARS - LIMB_CHARS + 1, 0, -LIMB_CHARS)
    return [
        F.conv(word.substr(pos, LIMB_CHARS), 16, 10).cast("decimal(17,0)")
        for pos in starts
    ]


def _carried(groups: Column) -> Column:
    """Propagate carries into digits (`text`) and a final `carry`, negative for a negative total."""

    def prepend_group(acc: Column, group: Column) -> Column:
        digits = F.pmod(group + acc.carry, GROUP_BASE)
        carry = ((group + acc.carry - digits) / GROUP_BASE).cast(INTEGER_DECIMAL_TYPE)
        text = F.concat(F.lpad(digits.cast("string"), GROUP_DIGITS, "0"), acc.text)
        return F.struct(carry.alias("carry"), text.alias("text"))

    initial = F.struct(
        F.lit(0).cast(INTEGER_DECIMAL_TYPE).alias("carry"), F.lit("").alias("text")
    )
    return F.aggregate(groups, initial, prepend_group)


def to_decimal_string(sum_cols: Sequence[str]) -> Column:
    """Combine the per-limb sum columns into a signed decimal string."""

    def sum_group(index: int) -> Column:
        factors = (
            16 ** (LIMB_CHARS * limb) // GROUP_BASE**index % GROUP_BASE
            for limb in range(LIMBS)
        )
        terms = (
            F.col(name) * factor for name, factor in zip(sum_cols, factors) if factor
        )
        return sum(terms, F.lit(0)).cast(INTEGER_DECIMAL_TYPE)

    def format_signed(groups: Column) -> Column:
        negated = _carried(F.transform(groups, lambda group: 0 - group))
        return F.when(
            _carried(groups).carry < 0, F.concat(F.lit("-"), negated.text)
        ).otherwise(_carried(groups).text)

    padded = F.transform(
        F.array(F.array(*map(sum_group, range(GROUPS)))), format_signed
    )[0]
    return F.regexp_replace(padded, r"\A(-?)0+(?=\d)", "$1")
