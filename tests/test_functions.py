"""Tests for row-level expressions against Python's CSV, decimal and float formatting behaviour."""

from __future__ import annotations

import random
import struct
from datetime import date, datetime
from decimal import Decimal

import pytest

from dosewatch import schema
from dosewatch.functions import csv_text
from dosewatch.functions.sql import literal
from dosewatch.functions.text import format_message, format_plain_decimal
from tests.awkward import format_csv_line
from tests.support import configured, make_df

UNPARSEABLE = "unreadable"

# The malformed values are synthetic test data.
PARSE_CASES = {
    schema.DATE: {
        " 2020-02-29 ": date(2020, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        "2021-02-29": UNPARSEABLE,
        "2020-1-1": UNPARSEABLE,
        "2020-01-01\n": UNPARSEABLE,
        "\t2020-01-01": UNPARSEABLE,
        "٢٠٢٠-٠١-٠١": UNPARSEABLE,
    },
    schema.TIMESTAMP: {
        "2020-01-01T23:00:00-05:00": datetime(2020, 1, 2, 4),
        "2020-01-01T00:10:00.25+05:30": datetime(2019, 12, 31, 18, 40, 0, 250_000),
        "2020-01-01T00:00:00-00:30": datetime(2020, 1, 1, 0, 30),
        "2019-03-10T02:30:00": datetime(2019, 3, 10, 2, 30),
        "2019-03-10T02:30:00.000001Z ": datetime(2019, 3, 10, 2, 30, 0, 1),
        "2020-01-01T23:59:60Z": UNPARSEABLE,
        "2020-01-01T10:00": UNPARSEABLE,
        "2020-01-01T10:00:00.": UNPARSEABLE,
        "2020-01-01T10:00:00+05:60": UNPARSEABLE,
    },
    schema.NUMBER: {
        "+.5e1": 5.0,
        "7.": 7.0,
        "1e-999": 0.0,
        "1e309": UNPARSEABLE,
        "1f": UNPARSEABLE,
    },
    schema.INTEGER: {
        "3.0": 3,
        "0e99": 0,
        "1200e-2": 12,
        "-2147483648": -(2**31),
        "2147483648": UNPARSEABLE,
        "3.5": UNPARSEABLE,
        "1e-999": UNPARSEABLE,
        "2.999999999999999999999": UNPARSEABLE,
    },
    schema.MONEY: {
        "1.005": Decimal("1.01"),
        "-0.005": Decimal("-0.01"),
        "0.00499999999999999999999999999999999999999999": Decimal("0.00"),
        "1e-999999999": Decimal("0.00"),
        "12.5e2": Decimal("1250.00"),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": UNPARSEABLE,
        "1e999999999": UNPARSEABLE,
    },
}


def evaluate(spark, expression: str, values, value_type: str = "string") -> list:
    df = make_df(spark, f"v {value_type}", [(value,) for value in values])
    return [result for (result,) in df.selectExpr(expression).collect()]


def test_split_line_round_trips_quoted_fields(spark):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('a,"\\ é😀#\n', k=rng.randrange(4)))
            for _ in range(rng.randint(2, 6))
        ]
        for _ in range(300)
    ]
    records.append(['"' * 50_000, "x" * 50_000])
    lines = [
        format_csv_line(fields, quote_all=rng.random() < 0.2) for fields in records
    ]
    assert evaluate(spark, csv_text.split_line("v"), lines) == records


def test_split_line_tolerates_unbalanced_quotes(spark):
    assert all(
        evaluate(spark, csv_text.split_line("v"), ['"', 'a"b,c', '"a"b,"c', '",'])
    )


def test_null_markers_require_exact_match(spark):
    non_markers = ["none", " NA", "NA ", "0", " "]
    texts = [*csv_text.NULL_MARKERS, *non_markers]
    expected = [None] * len(csv_text.NULL_MARKERS) + non_markers
    assert evaluate(spark, csv_text.null_if_marker("v"), texts) == expected


def test_padding_is_trimmed_only_beyond_max_length(spark):
    cases = {
        "a ": "a ",
        "a     ": "a  ",
        "😀😀😀 ": "😀😀😀",
        "abcd  ": "abcd",
        "     ": "   ",
    }
    assert evaluate(spark, csv_text.trim_excess_padding("v", 3), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("value_type", PARSE_CASES)
def test_parses_typed_values(spark, value_type, ansi):
    parse_expr = f"({csv_text.is_parseable('v', value_type)}, {csv_text.cast_text('v', value_type)})"
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        results = evaluate(spark, parse_expr, PARSE_CASES[value_type])
    actual = [value if is_parseable else UNPARSEABLE for is_parseable, value in results]
    assert dict(zip(PARSE_CASES[value_type], actual)) == PARSE_CASES[value_type]


def test_format_plain_decimal_returns_shortest_representation(spark):
    rng = random.Random(0)
    values = [
        1720.0,
        -0.0004,
        1e7,
        12345678.9,
        2e23,
        1e23,
        5e-324,
        1.7976931348623157e308,
        0.001,
    ]
    mantissas = [round(rng.uniform(-1, 1), rng.randint(1, 17)) for _ in range(4_000)]
    values += [mantissa * 10 ** (n % 44 - 20) for n, mantissa in enumerate(mantissas)]
    values += [-7.047075777513194e18, 2.0**62, 2.0**63, 5.641232424577593e-278]
    values += [
        struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0] for _ in range(300)
    ]
    formatted = [format(Decimal(repr(value)), "f") for value in values]
    expected = [text if "." in text else f"{text}.0" for text in formatted]
    assert evaluate(spark, format_plain_decimal("v"), values, "double") == expected


def test_literal_round_trips_special_characters(spark):
    texts = ["it's", "back\\slash\\", '"', "${spark.app.name}", "%_\\%", "é😀\n"]
    assert list(spark.sql(f"SELECT {', '.join(map(literal, texts))}").first()) == texts


def test_format_message_propagates_null(spark):
    assert evaluate(spark, format_message("<{v}> it's"), ["{v}", None]) == [
        "<{v}> it's",
        None,
    ]
