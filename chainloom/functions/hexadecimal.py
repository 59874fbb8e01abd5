"""Exact decoding of hex quantities of up to 256 bits.

`conv` alone is not enough: it is limited to 64 bits (about 18 ether in wei), and it accepts the
valid prefix of an invalid string. `significant_digits` validates a quantity, and the other
functions take its result. They reference their argument several times, so pass a named column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY_PATTERN = r"\A(?:0[xX])?0*([0-9a-fA-F]{1,64})\z"


def significant_digits(text: Column) -> Column:
    """Return lowercase digits without `0x` or leading zeros, or null for an invalid quantity."""
    return F.nullif(F.lower(F.regexp_extract(text, QUANTITY_PATTERN, 1)), F.lit(""))


def is_below(digits: Column, limit: int) -> Column:
    """Check whether the value is below a constant of any width, without decoding it."""
    limit_hex = f"{limit:x}"
    width = F.length(digits)
    return (width < len(limit_hex)) | ((width == len(limit_hex)) & (digits < limit_hex))


def to_bigint(digits: Column) -> Column:
    """Decode hex digits to a bigint, or null on overflow."""
    return F.when(is_below(digits, 2**63), F.conv(digits, 16, 10).cast("bigint"))


def to_decimal(digits: Column, limit: int = 10**38) -> Column:
    """Decode hex digits to a decimal(38,0), or null if the value is at least `limit`."""
    padded = F.lpad(digits, 32, "0")
    high, low = (
        F.conv(padded.substr(pos, 16), 16, 10).cast("decimal(20,0)") for pos in (1, 17)
    )
    shift = F.lit(str(2**64)).cast("decimal(20,0)")
    return F.when(is_below(digits, limit), (high * shift + low).cast("decimal(38,0)"))


def to_double(digits: Column, factor: int = 1) -> Column:
    """Return the double nearest to the exact product of the value and `factor`."""
    if not 0 < factor < 2**31:
        raise ValueError(f"factor must lie between 1 and 2**31 - 1, not {factor}")
    # Values below 2**52 are exact as doubles, so only the multiplication rounds.
    small_result = F.conv(digits, 16, 10).cast("bigint") * float(factor)
    # The JVM parses hex float literals such as 0x1fp0 and rounds them correctly at any width.
    product = digits if factor == 1 else _multiply(digits, factor)
    large_result = F.concat(F.lit("0x"), product, F.lit("p0")).cast("double")
    return F.when(F.length(digits) <= 13, small_result).otherwise(large_result)


def _multiply(digits: Column, factor: int) -> Column:
    """Return the exact product as hex digits, using long multiplication on nine 32-bit limbs."""
    padded = F.lpad(digits, 72, "0")

    def prepend_limb(acc: Column, position: Column) -> Column:
        limb = F.conv(padded.substr(position, F.lit(8)), 16, 10).cast("bigint")
        total = limb * factor + acc["carry"]
        limb_hex = F.lpad(F.hex(total.bitwiseAND(0xFFFFFFFF)), 8, "0")
        return F.struct(
            F.shiftright(total, 32).alias("carry"),
            F.concat(limb_hex, acc["text"]).alias("text"),
        )

    initial = F.struct(F.lit(0).cast("bigint").alias("carry"), F.lit("").alias("text"))
    positions = F.sequence(F.lit(65), F.lit(1), F.lit(-8))
    return F.aggregate(positions, initial, prepend_limb)["text"]
