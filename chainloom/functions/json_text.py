"""Strict JSON parsing.

`from_json` accepts single quotes, ignores trailing content after the first value and tolerates
some syntax errors. These helpers accept exactly one complete object. They wrap the text in an
array with a trailing sentinel: text that closes the array early or adds elements to it is detected
because the sentinel is not at its expected index.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}

# Randomized so that a payload cannot spoof the sentinel.
END_MARKER = f"end_{uuid.uuid4().hex[:16]}"


def read(text: Column, schema: str) -> Column:
    """Parse `text` with `from_json`, with non-standard JSON syntax disabled."""
    return F.from_json(text, schema, STRICT_JSON_OPTIONS)


def utf8_text(value: Column) -> Column:
    """Decode bytes to a string, or null if they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def is_object(text: Column) -> Column:
    """Return true if `text` is exactly one complete JSON object, otherwise false or null."""
    # Parsing the elements as strings forces the parser to validate every token.
    items = read(
        F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]')), "array<string>"
    )
    return text.rlike(r"\A\s*\{") & (F.slice(items, 2, 2) == F.array(F.lit(END_MARKER)))


def parse_object(
    text: Column, fields: str, fallback_parser: Callable[[Column], Column] | None = None
) -> Column:
    """Parse a complete JSON object into a struct of `fields`, or null for any other text.

    Text that matches the schema is parsed once. Only the rest is syntax-checked and passed to
    `fallback_parser`, which handles values of the wrong type; by default they become null.

    The result is a one-row generator, so it must be a top-level expression in a `select`. This
    prevents Catalyst from duplicating the parse in every filter on the parsed fields.
    """
    wrapped = F.concat(
        F.lit(f'{{"{END_MARKER}":['), text, F.lit(f',{{"{END_MARKER}":true}}]}}')
    )
    item_schema = f"struct<{fields}, {END_MARKER} boolean>"
    first_pass = read(wrapped, f"{END_MARKER} array<{item_schema}>, _misfit string")
    fallback = fallback_parser(text) if fallback_parser else read(text, fields)

    def select_result(parsed: Column) -> Column:
        items = parsed[END_MARKER]
        is_valid = parsed["_misfit"].isNull() & F.get(items, 1)[END_MARKER]
        return F.when(is_valid, items[0].dropFields(END_MARKER)).when(
            is_object(text), fallback
        )

    return F.explode(F.transform(F.array(first_pass), select_result))


def string_value(value: Column) -> Column:
    """Extract a JSON string from a variant, or null for numbers and other types."""
    text = value.try_cast("string")
    # Only strings can start with 0x, so most values skip the slower type check.
    return F.when(
        text.startswith("0x") | (F.schema_of_variant(value) == "STRING"), text
    )


def number_value(value: Column, sql_type: str) -> Column:
    """Cast a variant to bigint or double, or null if it is not a compatible JSON number."""
    type_pattern = "^BIGINT" if sql_type == "bigint" else "^(BIGINT|DECIMAL|DOUBLE)"
    return F.when(
        F.schema_of_variant(value).rlike(type_pattern), value.try_cast(sql_type)
    )


def value_types(text: Column) -> Column:
    """Return the JSON type of each top-level value in an object, in `json_object_keys` order."""
    # Adding a space after every quote keeps the JSON valid and prefixes each string with a space,
    # so the string "1" and the number 1 still differ after both are parsed as strings.
    marked = F.replace(text, F.lit('"'), F.lit('" '))

    def infer_json_type(value: Column) -> Column:
        first_char = value.substr(1, 1)
        return (
            F.when(value.isNull(), "null")
            .when(first_char == " ", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )

    return F.transform(
        F.map_values(read(marked, "map<string,string>")), infer_json_type
    )
