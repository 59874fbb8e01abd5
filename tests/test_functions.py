"""Test column expressions against Python's unbounded integers, rounding and JSON parser."""

import json
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainloom.functions import amounts, hexadecimal, json_text, utc


def evaluate(spark, inputs: list, expression) -> list:
    """Evaluate `expression(column)` for each input and return the results in order."""
    df = spark.createDataFrame(pa.table({"x": inputs}))
    return [value for (value,) in df.select(expression(F.col("x"))).collect()]


any_width_integers = st.integers(0, 256).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
)
edges = [
    bound + delta
    for bound in (1, 2**52, 2**53, 2**63, 2**64, 10**38)
    for delta in (-1, 0, 1)
]


@given(st.lists(any_width_integers, min_size=50, max_size=200))
@example([*edges, 2**256 - 1])
def test_hex_quantities_decode_exactly(spark, numbers):
    def decode(digits):
        return F.struct(
            hexadecimal.to_bigint(digits),
            hexadecimal.to_decimal(digits),
            hexadecimal.to_double(digits),
            hexadecimal.to_double(digits, amounts.TRANSFER_GAS),
        )

    assert evaluate(spark, [f"{number:x}" for number in numbers], decode) == [
        (
            n if n < 2**63 else None,
            n if n < 10**38 else None,
            float(n),
            float(n * 21_000),
        )
        for n in numbers
    ]


def test_significant_digits_normalises_hex_and_rejects_invalid_input(spark):
    cases = {
        "0x1F": "1f",
        "0X00ff": "ff",
        "ff": "ff",
        "0x0": "0",
        "0x" + "0" * 80 + "1": "1",
    }
    cases |= dict.fromkeys(
        ["", "0x", "1fzz", "-0x1", " 0x1", "0x1\n", "0x1" + "0" * 64, None]
    )
    assert evaluate(spark, list(cases), hexadecimal.significant_digits) == list(
        cases.values()
    )


@pytest.mark.parametrize("unit, places", [(10**9, 4), (10**18, 10)])
@given(st.lists(st.integers(0, 10**30), min_size=50, max_size=100))
@example([0, 1, 2, 312, 937, 2**53])
def test_round_exactly_matches_python_float_rounding(spark, unit, places, numbers):
    step = unit // 10**places
    ties = [number % 10**9 * step + step // 2 for number in numbers]
    scaled = [wei / float(unit) for wei in numbers + ties]
    rounded = evaluate(
        spark, scaled, lambda value: amounts.round_exactly(value, places)
    )
    assert rounded == [round(value, places) for value in scaled]


def test_exact_ether_preserves_wei_precision(spark):
    ether = evaluate(spark, [Decimal(1), Decimal(10**37 + 1)], amounts.exact_ether)
    assert ether == [
        Decimal("1E-18"),
        Decimal("10000000000000000000.000000000000000001"),
    ]


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


# Deliberately corrupt valid JSON by splicing in synthetic fragments.
VALID_JSON = '{"a": 1, "b": ["x", {"c": null}], "d": "e"}'
fragments = st.sampled_from([*" }],'\"\\\0", "", "{}", '],"closed":true}'])
corrupted_json = st.builds(
    lambda start, length, fragment: VALID_JSON[:start]
    + fragment
    + VALID_JSON[start + length :],
    st.integers(0, len(VALID_JSON)),
    st.integers(0, 2),
    fragments,
)


@given(st.lists(corrupted_json, min_size=100, max_size=200))
@example(["", "null", "[]", "[{}]", "{},{}", "{'a': 1}", " {} "])
@example(['{},"end"]', '{}],"closed":true}', '{}],"items":[{}', "{},{}]}"])
def test_parser_accepts_only_a_single_complete_json_object(spark, texts):
    expected = [is_json_object(text) for text in texts]
    parsed = evaluate(
        spark, texts, lambda text: json_text.parse_object(text, "a bigint")
    )
    assert [fields is not None for fields in parsed] == expected
    assert [
        bool(result) for result in evaluate(spark, texts, json_text.is_object)
    ] == expected


def test_value_types_distinguishes_strings_from_other_json_types(spark):
    text = json.dumps(
        dict(a="1", b=1, c="", d="true", e=False, f=None, g="{", h={"i": "\\"}, j=[])
    )
    expected = "string number string string boolean null string object array".split()
    assert evaluate(spark, [text], json_text.value_types) == [expected]


def test_dates_are_utc_and_out_of_range_epochs_are_null(spark):
    seconds = [-1, 0, 86_399, 253_402_300_799, 253_402_300_800, 2**63 - 1]
    dates = evaluate(
        spark, seconds, lambda value: utc.date(utc.from_epoch_seconds(value))
    )
    assert dates == [
        date(1969, 12, 31),
        *[date(1970, 1, 1)] * 2,
        date(9999, 12, 31),
        None,
        None,
    ]
