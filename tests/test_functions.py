"""Tests for the column functions."""

import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, TimestampNTZType

from curbstone.functions import times
from curbstone.functions.casts import cast_column
from curbstone.functions.identifiers import stable_uuid
from curbstone.functions.json_text import parse_json_fields, json_object, json_string
from curbstone.functions.numbers import ratio_at_least, sum_money
from curbstone.functions.text import normalize_name
from tests.awkward_tables import INVALID_TIMESTAMPS
from tests.support import create_df


def values(spark, dtype, inputs, expression):
    df = create_df(spark, f"x {dtype}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression).collect()]


def test_parse_timestamp_requires_exact_format(spark):
    parsed = values(
        spark,
        "string",
        ["2024-02-29 23:59:59", *INVALID_TIMESTAMPS],
        times.parse_timestamp("x"),
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59)] + [None] * len(
        INVALID_TIMESTAMPS
    )


def test_time_arithmetic_ignores_daylight_saving(spark):
    start = times.time_literal(datetime(2024, 3, 10, 2, 30))
    end = times.time_literal(datetime(2024, 3, 10, 3, 0, 30))
    df = spark.range(1).select(
        times.minutes_between(start, end),
        times.truncate_to_hour(start),
        times.days_before(end, 1),
    )
    assert tuple(df.first()) == (
        30.5,
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 9, 3, 0, 30),
    )


def test_cast_to_timestamp_ntz_uses_utc(spark):
    df = create_df(
        spark, "x timestamp", [(datetime(2024, 11, 3, 7, 30, 0, 5, tzinfo=UTC),)]
    )
    cast_df = df.select(cast_column(df.schema["x"], TimestampNTZType()))
    assert cast_df.first()[0] == datetime(2024, 11, 3, 7, 30, 0, 5)


def test_strict_cast_raises_where_lenient_cast_returns_null(spark):
    df = create_df(spark, "x string", [("12",), (None,), ("twelve",)])
    lenient, strict = (
        cast_column(df.schema["x"], IntegerType(), flag) for flag in (False, True)
    )
    assert [row[0] for row in df.select(lenient).collect()] == [12, None, None]
    assert [row[0] for row in df.limit(2).select(strict).collect()] == [12, None]
    with pytest.raises(Exception, match="x is no int: twelve"):
        df.select(strict).collect()


def test_sum_money_rounds_after_aggregation(spark):
    assert values(spark, "double", [0.1] * 3, sum_money("x")) == [0.3]
    assert values(spark, "double", [0.004] * 5, sum_money("x")) == [0.02]


def test_ratio_comparison_is_exact_beyond_double_precision(spark):
    denominator = 20 * 10**16
    results = values(
        spark,
        "bigint",
        [19 * 10**16, 19 * 10**16 - 1],
        ratio_at_least("x", F.lit(denominator), 0.95),
    )
    assert results == [True, False]


def test_stable_uuids_are_valid_deterministic_and_unique_per_composite_key(spark):
    df = create_df(
        spark,
        "a string, b string",
        [("1", "23"), ("12", "3"), (None, "1"), ("1", None)],
    )
    ids = [row[0] for row in df.select(stable_uuid("a", "b")).collect()]
    assert ids == [row[0] for row in df.select(stable_uuid("a", "b")).collect()]
    assert len(set(ids)) == 4 and {uuid.UUID(value).version for value in ids} == {3}


def test_json_round_trip(spark):
    json_col = json_object(n=F.lit(3), missing=F.lit(None).cast("int"), s="x")
    assert values(spark, "string", ['a"b'], json_col) == ['{"n":3,"s":"a\\"b"}']
    parsed_col = json_string(parse_json_fields(json_col, "n int, s variant")["s"])
    assert values(spark, "string", ['a"b'], parsed_col) == ['a"b']


def test_json_with_trailing_content_is_invalid(spark):
    # The malformed JSON strings are synthetic test data.
    texts = [' {"n": 1}\n', '{"n": 1}]', '{"n": 1},{"n": 2}', '{"n": 1} x']
    assert values(spark, "string", texts, parse_json_fields("x", "n int")["n"]) == [
        1,
        None,
        None,
        None,
    ]


def test_name_normalization(spark):
    names = [" CAFE\N{COMBINING ACUTE ACCENT} \t\r\nRow ", "a\N{NO-BREAK SPACE}b", None]
    expected = [
        "caf\N{LATIN SMALL LETTER E WITH ACUTE} row",
        "a\N{NO-BREAK SPACE}b",
        None,
    ]
    assert values(spark, "string", names, normalize_name("x")) == expected
