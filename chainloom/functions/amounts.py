"""Ether units and rounding of stored amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_PER_ETHER = 1e18
WEI_PER_GWEI = 1e9
GWEI_PER_ETHER = 1e9

# Gas used by a plain transfer. Blocks do not include receipts, so all fee estimates use this.
TRANSFER_GAS = 21_000

# Decimal places kept in the transaction tables.
ETHER_PLACES = 10
GWEI_PLACES = 4


def round_exactly(value: Column, places: int) -> Column:
    """Round a double's exact binary value to at most 11 decimal places, with ties to even.

    `round` and `bround` use the shortest decimal representation instead, so they treat 0.00015
    as a tie even though that double is slightly smaller. This function recovers the scaled
    value's rounding error with Dekker's exact product to distinguish true ties from apparent ones.
    """
    if not 0 <= places <= 11:
        raise ValueError(f"places must lie between 0 and 11, not {places}")
    scale = float(10**places)
    scaled = value * scale
    split_product = value * float(2**27 + 1)
    upper_bits = split_product - (split_product - value)
    error = (upper_bits * scale - scaled) + (value - upper_bits) * scale
    is_apparent_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    rounded = F.rint(
        F.when(is_apparent_tie, scaled + F.signum(error) * 0.5).otherwise(scaled)
    )
    # Once the scaled value reaches 2**53, adjacent doubles are more than one rounding unit apart.
    return F.when(F.abs(scaled) < float(2**53), rounded / scale).otherwise(value)


def exact_ether(wei: Column) -> Column:
    """Convert integer wei to decimal(38,18) ether. Decimal division would keep only six places."""
    return F.concat(wei.cast("string"), F.lit("E-18")).cast("decimal(38,18)")


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))
