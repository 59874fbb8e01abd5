"""Expressions over the transaction columns, shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainloom.functions import utc
from chainloom.schemas import TRANSACTION_TYPES

# Length of the `0x` prefix plus the hex-encoded four-byte function selector.
SELECTOR_CHARS = 10


def is_address(column: str) -> Column:
    """Check whether an address column is neither null nor empty."""
    return F.col(column) != ""


def count_addresses(column: str) -> Column:
    """Count the distinct non-empty addresses in a column."""
    return F.count_distinct(F.when(is_address(column), F.col(column)))


def has_block_timestamp() -> Column:
    """Check whether the block timestamp is known."""
    return utc.is_known_time(F.col("block_timestamp"))


def is_transfer() -> Column:
    """Check whether the transaction transfers ether between two different addresses."""
    return (
        (F.col("value_eth") > 0)
        & is_address("from_address")
        & is_address("to_address")
        & (F.col("from_address") != F.col("to_address"))
    )


def has_call_data() -> Column:
    """Check whether `input_data` contains more than the `0x` prefix."""
    return F.coalesce(F.length("input_data") > 2, F.lit(False))


def selector() -> Column:
    """Extract the function selector from `input_data`, without normalizing it."""
    return F.substring("input_data", 1, SELECTOR_CHARS)


def block_date() -> Column:
    """Return the block's UTC date, aliased as `block_date`."""
    return utc.date("block_timestamp").alias("block_date")


def block_hour() -> Column:
    """Return the block timestamp truncated to the UTC hour, aliased as `hour_start`."""
    return utc.period_start("block_timestamp", utc.HOUR).alias("hour_start")


def explode_sides() -> Column:
    """Generate two rows of `side`, `address` and `counterparty`: sender, then recipient."""

    def build_side(side: str, address_col: str, counterparty_col: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(address_col).alias("address"),
            F.col(counterparty_col).alias("counterparty"),
        )

    return F.inline(
        F.array(
            build_side("sender", "from_address", "to_address"),
            build_side("recipient", "to_address", "from_address"),
        )
    )


def inclusion_id() -> Column:
    """Hash all columns except `ingested_at` with SHA-256, so redelivered messages share an ID."""
    normalizers = {
        "timestamp": F.unix_micros,
        # Adding zero normalizes -0.0 to 0.0, so equal values hash the same.
        "double": lambda name: F.col(name) + 0.0,
    }
    fields = [
        normalizers.get(sql_type, F.col)(name).alias(name)
        for name, sql_type in TRANSACTION_TYPES.items()
        if name != "ingested_at"
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256)).alias("inclusion_id")
