"""Test column expressions for text parsing, JSON handling, decimals, the calendar and measures."""

import json
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlehouse import layouts
from candlehouse.functions.dates import build_calendar, date_from_id
from candlehouse.functions.decimals import to_decimal
from candlehouse.functions.json_text import is_json, json_spellings
from candlehouse.functions.measures import with_measures
from candlehouse.operators.histories import stock_history_window
from tests.support import make_df, make_stock_history, collect_sorted_tuples

# Synthetic, deliberately malformed test inputs.
MALFORMED_JSON = ["{'a': 1}", '{"a": NaN}', '"\\q"', '"a\tb"', "[1,]", "01", "\ufeff{}"]
NOT_JSON = [
    None,
    "",
    " ",
    "{} x",
    "{}{}",
    "1,2",
    "1] x",
    '1, "a": 2',
    '1], "a": [2',
    "1}",
    *MALFORMED_JSON,
]

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=6,
)
CORRUPTED_JSON = st.builds(
    lambda text, offset, patch: text[:offset] + patch + text[offset + len(patch) :],
    JSON_VALUES.map(json.dumps),
    st.integers(0, 30),
    st.text('{}[]",:\\ 1e.-', max_size=2),
)


def apply(spark, column_fn, values, arrow_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, arrow_type)}))
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def canonical_json(body):
    return json_spellings(body).canonical


def test_rejects_malformed_json(spark):
    assert apply(spark, is_json, NOT_JSON) == [False] * len(NOT_JSON)
    assert apply(spark, canonical_json, NOT_JSON) == [None] * len(NOT_JSON)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(CORRUPTED_JSON, min_size=20, max_size=40))
def test_json_validators_agree(spark, bodies):
    assert apply(spark, is_json, bodies) == [
        text is not None for text in apply(spark, canonical_json, bodies)
    ]


def test_accepts_json_with_long_strings_long_numbers_and_deep_nesting(spark):
    bodies = [
        f'["{"x" * 21_000_000}"]',
        "7" * 5000,
        f"[0.{'7' * 1200}]",
        '{"a": [' * 600 + "]}" * 600,
    ]
    assert apply(spark, is_json, bodies) == [True] * 4
    assert (
        apply(spark, lambda body: canonical_json(body).isNotNull(), bodies)
        == [True] * 4
    )


def test_exact_json_preserves_float_literals(spark):
    bodies = ['{"a":1.50,"b":"1.50","a":[1e3,0.00001]}', '{"a":1}']
    assert list(map(tuple, apply(spark, json_spellings, bodies))) == [
        ('{"a": [1000.0, 1e-05], "b": "1.50"}', '{"a": [1e3, 0.00001], "b": "1.50"}'),
        ('{"a": 1}', None),
    ]


def test_canonical_json_normalizes_whitespace_and_escapes_but_preserves_key_order(
    spark,
):
    cases = {
        ' {\n"b" :1,"a":[ 1,2 ]}\n': '{"b": 1, "a": [1, 2]}',
        '{"a":1,"b":2,"a":3}': '{"a": 3, "b": 2}',
        '"é \\u00E9 \\/ \\u000a \U0001f4c8, :"': '"\\u00e9 \\u00e9 / \\n \\ud83d\\udcc8, :"',
        "[1e999]": '["1e999"]',
        "null": "null",
    }
    assert apply(spark, canonical_json, list(cases)) == list(cases.values())


def test_to_decimal_rounds_shortest_repr_of_each_double(spark):
    rng = random.Random(3)
    doubles = [
        0.0000005,
        -0.0000005,
        1.0000015,
        2.675,
        0.1 + 0.2,
        2.0**53,
        999999999999999872.0,
    ]
    doubles += [rng.choice([-1, 1]) * 10 ** rng.uniform(-8, 17.9) for _ in range(3000)]
    actual = apply(
        spark,
        lambda _: to_decimal("value", "decimal(24,6)"),
        [*doubles, 1e18, None],
        pa.float64(),
    )
    expected = [
        Decimal(repr(double)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        for double in doubles
    ]
    assert actual == [*expected, None, None]


def test_calendar_covers_every_day_from_2010_to_2030(spark):
    calendar_df = build_calendar(spark)
    assert calendar_df.dtypes == list(layouts.CALENDAR.columns.items())
    assert collect_sorted_tuples(
        calendar_df.agg(
            F.count("*"),
            F.count_if("is_weekend"),
            F.every(date_from_id() == F.col("date")),
        )
    ) == [(7670, 2192, True)]
    monday = (
        20250428,
        date(2025, 4, 28),
        1,
        "Monday   ",
        28,
        4,
        "April    ",
        2,
        2025,
        False,
    )
    assert collect_sorted_tuples(calendar_df.filter("date_id = 20250428")) == [monday]


def test_measures_match_known_values(spark):
    facts = make_stock_history(1, [102, 104, 100, 100, 110, 105, 107, 116, 120])
    facts[-1].update(open_price=116, high_price=121, low_price=115)
    measures_df = with_measures(
        make_df(spark, layouts.FACTS, facts), stock_history_window()
    )
    latest_row = (
        measures_df.orderBy(F.desc("date_id")).select(*layouts.MEASURE_COLUMNS).first()
    )
    assert tuple(latest_row) == pytest.approx(
        (108.285714, 4, 3.448276, 5.172414, 118, True, False, 3.448276)
    )


def test_nulls_and_zeros_give_null_measures_and_false_flags(spark):
    facts = [
        {**fact, "open_price": 0} for fact in make_stock_history(1, [10, None, 0, 20])
    ]
    measures_df = with_measures(
        make_df(spark, layouts.FACTS, facts), stock_history_window()
    )
    assert collect_sorted_tuples(
        measures_df,
        "date_id",
        "moving_avg",
        "daily_return",
        "price_change_pct",
        "is_bullish_day",
    ) == [
        (20240101, 10, None, None, True),
        (20240102, 10, None, None, False),
        (20240103, 5, None, None, False),
        (20240104, 10, None, None, True),
    ]
