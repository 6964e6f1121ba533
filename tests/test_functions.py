"""Tests for column expressions: number and JSON parsing, correlation and calendar helpers."""

import itertools
import json
import math

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql import functions as F

from hearthstat.domain import CRISIS, INTERVENTION, PANDEMIC
from hearthstat.functions.json_text import parse_object, quote_numbers
from hearthstat.functions.numbers import to_double, to_int, to_year
from hearthstat.functions.statistics import correlation_p_value, pearson
from hearthstat.functions.years import period_labels, lag_by_years
from tests.helpers import assert_rows, settings, table

NUMBERS = [
    ("12", 12, 12.0),
    (" \t12\r\n", 12, 12.0),
    ("+3", 3, 3.0),
    ("12.7", 12, 12.7),
    ("-12.7", -12, -12.7),
    (".5", 0, 0.5),
    ("-.5", 0, -0.5),
    ("5.", 5, 5.0),
    ("0.99999999999999999999", 0, 1.0),
    ("2147483647.9", 2147483647, 2147483647.9),
    ("-2147483648", -2147483648, -2147483648.0),
    ("2147483648", None, 2147483648.0),
    ("1e3", None, 1000.0),
]
NOT_NUMBERS = [
    None,
    "",
    ".",
    "..",
    "+",
    "1,5",
    "1 2",
    "2008p",
    "NaN",
    "inf",
    "1e999",
    "1d",
    "1f",
]
NOT_NUMBERS += ["0x1p3", "\x0012", "\u00a012", "١٢"]


def parse_numbers(spark, texts):
    text = F.col("text")
    return table(spark, "text string", zip(texts)).select(
        text, to_int(text), to_double(text)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_is_independent_of_ansi_mode(spark, ansi):
    expected = NUMBERS + [(text, None, None) for text in NOT_NUMBERS]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows(parse_numbers(spark, [text for text, *_ in expected]), expected)


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.text("019.+-e \t", max_size=7), min_size=100, max_size=200
    )
)
def test_number_parsing_matches_python(spark, texts):
    def parse_with_python(text):
        try:
            number = float(text)
        except ValueError:
            return text, None, None
        return (
            text,
            None if "e" in text else int(number),
            number if math.isfinite(number) else None,
        )

    assert_rows(parse_numbers(spark, texts), map(parse_with_python, texts))


def test_to_year_fast_path_matches_to_int_for_four_character_strings(spark):
    texts = map("".join, itertools.product("019.+-e \x00\x7fé", repeat=4))
    df = table(spark, "text string", zip(texts))
    text = F.col("text")
    assert_rows(df.where(~to_year(text).eqNullSafe(to_int(text))), [])


def test_quote_numbers_preserves_number_formatting_and_strings(spark):
    text = r'{"a 1, ": [750.50, -0, 1E+3 , 12345678901234567890.10], "b\\": "x\" 2]", "c":{"d":0}}'
    long_text = '["' + r"\n1," * 200_000 + '", ' + '"x",' * 200_000 + "1.10]"
    quoted = table(spark, "text string", [(text,), (long_text,)]).select(
        "text", quote_numbers(F.col("text"))
    )
    for before, after in quoted.collect():
        assert json.loads(after) == json.loads(before, parse_int=str, parse_float=str)


def test_parse_object_accepts_only_a_single_complete_json_object(spark):
    # Synthetic malformed inputs.
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        '{"a":1',
        '[{"a":1}]',
    ]
    malformed += [
        "{'a':1}",
        '{"a":01}',
        '{"a":1,"b":NaN}',
        '{"a":1,}',
        "{1:2}",
        "null",
        "1",
        "",
        None,
    ]
    df = table(spark, "text string", zip([' \n{"b":[{}],\n"\\u0061":1}\n', *malformed]))
    parsed = df.select(
        parse_object(quote_numbers(F.col("text")), "a string").alias("object")
    )
    assert_rows(parsed.where("object is not null").select("object.a"), [("1",)])


def test_input_cannot_spoof_the_json_parsing_wrapper(spark):
    # Synthetic injection payloads.
    injections = [
        '{"a":"1"},{"_end_of_text":true}]}junk',
        '{"a":"2"}],"items":[{"a":"3"}',
    ]
    valid_json = '{"a":"4","_end_of_text":"x","_parse_error":"y","items":5}'
    df = table(spark, "text string", zip([*injections, valid_json]))
    assert_rows(
        df.select(parse_object(F.col("text"), "a string")["a"]), zip([None, None, "4"])
    )


@pytest.mark.parametrize("scale", [1e160, 1e307, 1e-170, 5e-324])
def test_correlation_is_scale_invariant(spark, scale):
    rows = [(1, 3 * scale), (2, 1 * scale), (3, 2 * scale)]
    pairs = table(spark, "x bigint, y double", rows).repartition(3)
    x, y = F.col("x"), F.col("y")
    assert_rows(pairs.agg(pearson(x, y), pearson(y, x)), [(-0.5, None)])


def test_correlation_preserves_sign_with_extreme_outlier(spark):
    pairs = table(spark, "x bigint, y double", [(1, 1e160), (2, 500.0), (3, 600.0)])
    assert_rows(pairs.agg(pearson(F.col("x"), F.col("y"))), [(-math.sqrt(3) / 2,)])


def test_correlation_skips_incomplete_pairs_and_is_null_for_zero_variance(spark):
    rows = [("line", x, 3.0 - 2 * x) for x in (1.0, 2.0, 5.0)] + [("line", 9.0, None)]
    rows += [("flat", float(x), 0.1) for x in range(101)] + [("flat", None, 7.0)]
    rows += [("single", 1.0, 2.0)]
    repartitioned = table(spark, "series string, x double, y double", rows).repartition(
        7
    )
    result = repartitioned.groupBy("series").agg(pearson(F.col("x"), F.col("y")))
    assert_rows(result, [("line", -1.0), ("flat", None), ("single", None)])


def test_p_value_matches_published_t_critical_values(spark):
    # Two-sided 5% critical values of Student's t, by degrees of freedom.
    critical_values = {
        1: 12.706205,
        2: 4.302653,
        3: 3.182446,
        4: 2.776445,
        17: 2.109816,
        30: 2.042272,
    }
    rows = [
        (-t / math.sqrt(t * t + dof), dof + 2) for dof, t in critical_values.items()
    ]
    cases = table(
        spark, "r double, n bigint", [*rows, (1.0, 3), (0.0, 9), (1.0, 2), (None, 1)]
    )
    p_values = [
        p
        for (p,) in cases.select(correlation_p_value(F.col("r"), F.col("n"))).collect()
    ]
    assert p_values == pytest.approx(
        [0.05] * len(rows) + [0.0, 1.0, None, None], abs=1e-6
    )


def test_lag_by_years_uses_calendar_years_not_row_offsets(spark):
    rows = [
        ("a", 2005, 1),
        ("a", 2006, 2),
        ("a", 2008, 3),
        ("b", 2009, 4),
        ("b", -(2**31), 5),
    ]
    series = table(spark, "key string, year int, value int", rows)
    result = series.select("value", lag_by_years(F.col("value"), keys=["key"]))
    assert_rows(result, [(1, None), (2, 1), (3, None), (4, None), (5, None)])


def test_overlapping_period_labels_are_sorted_and_concatenated(spark):
    years = table(spark, "year int", zip([2006, 2007, 2020, 2022, None]))
    labels = years.select(
        period_labels(F.col("year"), [PANDEMIC, CRISIS, INTERVENTION])
    )
    assert_rows(
        labels, zip([None, "crisis", "intervention|pandemic", "pandemic", None])
    )
