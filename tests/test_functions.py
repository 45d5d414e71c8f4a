"""Unit tests for the type conversion, text, date, money and batch key functions."""

from __future__ import annotations

import math
import random
import struct
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from checklake.functions.batch_keys import batch_date, batch_key, to_batch_key
from checklake.functions.clock import (
    clock_time,
    from_epoch_seconds,
    to_epoch_seconds,
    valid_date,
)
from checklake.functions.conversion import convert
from checklake.functions.fields import Field, prune_schema
from checklake.functions.money import to_cents, divide_rounded
from checklake.functions.text import cast_columns_to_string
from checklake.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING
from checklake.session import create_report_df

TYPE_MISMATCH = object()


def make_single_column_df(spark, data_type: str, values):
    return create_report_df(spark, [(value,) for value in values], f"v {data_type}")


def collect_values(df) -> list:
    return df.toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    ("stored", "target", "cases"),
    [
        (
            "bigint",
            INT,
            {
                2**31 - 1: 2**31 - 1,
                -(2**31): -(2**31),
                2**31: TYPE_MISMATCH,
                None: None,
            },
        ),
        ("bigint", DOUBLE, {12: 12.0}),
        ("bigint", STRING, {90: "90"}),
        ("bigint", BOOLEAN, {1: TYPE_MISMATCH, None: None}),
        (
            "double",
            INT,
            {
                -3.0: -3,
                -2.5: TYPE_MISMATCH,
                3e9: TYPE_MISMATCH,
                math.nan: TYPE_MISMATCH,
                math.inf: TYPE_MISMATCH,
            },
        ),
        (
            "double",
            BIGINT,
            {3e9: 3_000_000_000, 2.0**63: TYPE_MISMATCH, -(2.0**63): -(2**63)},
        ),
        (
            "decimal(21,1)",
            BIGINT,
            {Decimal(2**53 + 1): 2**53 + 1, Decimal(2**63): TYPE_MISMATCH},
        ),
        ("boolean", INT, {True: TYPE_MISMATCH}),
        (
            "string",
            INT,
            {
                "2": 2,
                "-07.00": -7,
                "2.5": TYPE_MISMATCH,
                "": TYPE_MISMATCH,
                "2\n": TYPE_MISMATCH,
            },
        ),
        (
            "string",
            BIGINT,
            {str(2**63 - 1): 2**63 - 1, str(2**63): TYPE_MISMATCH, "+1": TYPE_MISMATCH},
        ),
        (
            "string",
            DOUBLE,
            {
                "-1.50": -1.5,
                "1e3": TYPE_MISMATCH,
                "NaN": TYPE_MISMATCH,
                " 1": TYPE_MISMATCH,
            },
        ),
        ("string", BOOLEAN, {"true": True, "false": False, "yes": TYPE_MISMATCH}),
        (
            "json",
            INT,
            {
                "2.0": 2,
                '"2"': 2,
                "1e2": 100,
                "null": None,
                "2.5": TYPE_MISMATCH,
                "[]": TYPE_MISMATCH,
            },
        ),
        (
            "json",
            DOUBLE,
            {"5e-05": 5e-05, "12": 12.0, '"n/a"': TYPE_MISMATCH, "true": TYPE_MISMATCH},
        ),
        ("json", BOOLEAN, {"true": True, "0": TYPE_MISMATCH, "1e0": TYPE_MISMATCH}),
        ("json", STRING, {'"a"': "a", "null": None, '{"a":1}': '{"a":1}'}),
    ],
)
def test_convert_is_lossless_or_flags_type_mismatch(spark, stored, target, cases):
    df = make_single_column_df(spark, "string" if stored == "json" else stored, cases)
    if stored == "json":
        df = df.selectExpr("parse_json(v) AS v")
    conversion = convert(Field.row(df.schema).child("v"), target)
    converted_df = df.selectExpr(conversion.value, conversion.misfit or "false")
    assert converted_df.schema[0].dataType == target
    assert [
        TYPE_MISMATCH if is_mismatch else value
        for value, is_mismatch in converted_df.collect()
    ] == list(cases.values())


def test_double_to_string_matches_python_repr(spark):
    rng = random.Random(1)
    random_bit_doubles = [
        struct.unpack("d", rng.randbytes(8))[0] for _ in range(20_000)
    ]
    typical_values = [
        rng.uniform(-1, 1) * 10 ** rng.randint(-6, 18) for _ in range(20_000)
    ]
    amounts = [rng.randint(-(10**10), 10**10) / 100 for _ in range(5_000)]
    powers = [2.0**n for n in range(-1074, 1024)] + [
        float(f"1e{n}") for n in range(-323, 309)
    ]
    edge_cases = [
        0.0,
        -0.0,
        2e23,
        9999999999999998.0,
        9.999e-05,
        math.nan,
        math.inf,
        -math.inf,
    ]
    doubles = [
        *random_bit_doubles,
        *typical_values,
        *amounts,
        *powers,
        *edge_cases,
        *(n * 5e-324 for n in range(200)),
    ]
    assert collect_values(
        cast_columns_to_string(make_single_column_df(spark, "double", doubles))
    ) == list(map(repr, doubles))


def test_cast_to_string_formats_primitives_and_preserves_nulls(spark):
    rows = [
        (True, -(2**63), " é\n", 1.0),
        (False, 0, "", 0.1),
        (None, None, None, None),
    ]
    string_df = cast_columns_to_string(
        create_report_df(spark, rows, "flag boolean, n bigint, s string, x double")
    )
    assert string_df.collect() == [
        ("True", "-9223372036854775808", " é\n", "1.0"),
        ("False", "0", "", "0.1"),
        (None, None, None, None),
    ]


def test_valid_date_accepts_only_strict_iso_calendar_dates(spark):
    date_strings = [
        "2024-02-29",
        "2025-02-29",
        "2025-1-01",
        "0000-01-01",
        "2025-01-01 ",
        "2025",
        None,
    ]
    dates = collect_values(
        make_single_column_df(spark, "string", date_strings).select(valid_date("v"))
    )
    assert dates == [date(2024, 2, 29), *[None] * 6]


def test_timestamp_parsing_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    timestamp_strings = [
        dst_gap_time.isoformat(),
        "2025-03-09T24:00:00",
        "2025-03-09T02:30:60",
        "2025-03-09",
    ]
    df = make_single_column_df(spark, "string", timestamp_strings)
    assert collect_values(df.select(clock_time("v"))) == [
        dst_gap_time,
        None,
        None,
        None,
    ]
    assert (
        collect_values(df.select(from_epoch_seconds(to_epoch_seconds("v"))))[0]
        == dst_gap_time
    )


def test_to_cents_rounds_half_away_from_zero(spark):
    rng = random.Random(2)
    amounts = [
        rng.randint(-(10**n), 10**n) / 1000 for n in range(2, 18) for _ in range(300)
    ]
    expected = [
        int(Decimal(repr(a)).scaleb(2).quantize(1, ROUND_HALF_UP)) for a in amounts
    ]
    df = make_single_column_df(spark, "double", [*amounts, None, math.nan, -math.inf])
    assert collect_values(df.select(to_cents("v"))) == [*expected, 0, 0, 0]


@pytest.mark.parametrize("amount", [1e16, -1e30])
def test_to_cents_raises_on_out_of_range_amount(spark, amount):
    with pytest.raises(PySparkException, match="too large"):
        make_single_column_df(spark, "double", [amount]).select(to_cents("v")).collect()


def test_division_rounds_half_away_from_zero(spark):
    pairs = [(5, 2), (-5, 2), (4, 3), (-1, 3), (0, 7), (2**62, 2**63 - 1)]
    df = create_report_df(spark, pairs, "a bigint, b bigint")
    assert collect_values(df.select(divide_rounded("a", "b"))) == [3, -3, 1, 0, 0, 1]


def test_batch_keys_use_the_calendar_year(spark):
    dates = [date(2024, 12, 30), date(2027, 1, 1), date(999, 2, 3)]
    keys = ["20241230", "20270101", "09990203"]
    assert list(map(batch_key, dates)) == keys
    assert list(map(batch_date, keys)) == dates
    assert (
        collect_values(
            make_single_column_df(spark, "date", dates).select(to_batch_key("v"))
        )
        == keys
    )
    assert batch_date(batch_key()) == date.today()
    with pytest.raises(ValueError, match="eight digits"):
        batch_date("../other")


def test_field_path_resolves_inside_json_strings(spark):
    df = make_single_column_df(
        spark, "string", ['{"a": {"b c": [1, 2]}}', '{"A": 1}', "plain", None]
    )
    array_field = Field.row(df.schema).at("v.a").child("b c").as_list()
    assert collect_values(df.select(F.expr(f"array_size({array_field.sql})"))) == [
        2,
        None,
        None,
        None,
    ]


def test_prune_schema_keeps_selected_fields_and_one_cheap_field_per_outline(spark):
    schema = StructType.fromDDL(
        "id bigint, xs array<struct<a: int, B: int, ys: array<struct<text: string, n: int>>>>"
    )
    pruned = prune_schema(schema, ["xs.a", "xs.b", "absent"], outlines=["xs.ys"])
    assert pruned == StructType.fromDDL(
        "xs array<struct<a: int, ys: array<struct<n: int>>>>"
    )
