"""Recovery of dead-letter messages with fixable formatting errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import json_text, utc
from chainloom.ingest import messages
from chainloom.quality.topic_audits import dead_letters
from chainloom.schemas import TRANSACTION_TYPES
from chainloom.sources.inputs import Data, read_input

NUMBER_PATTERN = r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
INTEGER_PATTERN = r"\A-?\d+\z"
ORIGIN_COLUMNS = ("topic", "partition_no", "offset_no", "reason")


def _parse_lenient(text: Column, sql_type: str) -> Column:
    """Parse a field as `sql_type`, accepting quoted numbers and millisecond timestamps."""
    if sql_type == "string":
        return text
    if sql_type == "double":
        return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    integer = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    if sql_type == "bigint":
        return integer
    return F.coalesce(
        utc.from_epoch_seconds(integer), utc.from_epoch_seconds(F.floor(integer / 1000))
    )


def repair(rejected: DataFrame) -> DataFrame:
    """Reparse messages leniently and return the rows the raw table accepts, with their origin.

    Keys are case-insensitive, and the last value of a duplicate key is used. `rejected` can be
    the `dead_letter_messages` table or a load's rejected messages.
    """
    text = json_text.utf8_text(F.col("value"))
    objects = rejected.where(~F.col("reason").isin("no_value", "not_object"))
    # A generator stops Catalyst from inlining the JSON parse into each field and filter below.
    entries = F.explode(
        F.array(F.map_entries(json_text.read(text, "map<string,string>")))
    )

    def get_field(name: str) -> Column:
        matches = F.filter("entries", lambda entry: F.lower(entry["key"]) == name)
        return F.try_element_at(matches, F.lit(-1))["value"].alias(name)

    fields = objects.withColumn("entries", entries).select(
        *ORIGIN_COLUMNS, *map(get_field, TRANSACTION_TYPES)
    )
    typed = {
        name: _parse_lenient(F.col(name), sql_type)
        for name, sql_type in TRANSACTION_TYPES.items()
    }
    return fields.withColumns(typed).where(messages.missing_column_reason().isNull())


def repair_dead_letters(spark: SparkSession, data: Data) -> DataFrame:
    """Recover rows rejected only for upper-case keys, quoted numbers or millisecond timestamps."""
    return repair(
        dead_letters(
            messages.decode_messages(read_input(spark, data, "topic_messages"))
        )
    )
