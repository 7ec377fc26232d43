"""Tests for column expressions. The malformed inputs are synthetic."""

import math
import re
import sys
import unicodedata
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import lit

from staymart.functions import geo, numeric, parsing, probability
from staymart.functions.json import parse_json
from staymart.operators.columns import create_literal_table

SPECIAL_CHAR_COLUMN = "a.b `c`"


def evaluate(spark, column_fn, values, dtype="string") -> list:
    df = create_literal_table(
        spark, [(value,) for value in values], f"value {dtype}"
    ).toDF(SPECIAL_CHAR_COLUMN)
    return [row[0] for row in df.select(column_fn(SPECIAL_CHAR_COLUMN)).collect()]


def evaluate_constant(spark, expression):
    return spark.range(1).select(expression).first()[0]


PARSER_CASES = {
    parsing.parse_money: {
        **{
            "$1,595.00": 1595,
            "-$5": -5,
            "$0.00": 0,
            " $1.2e3 ": 1200,
            "+.5": 0.5,
            "7.": 7,
        },
        **dict.fromkeys(["12d", "1f", "nan", "Infinity", "1e999", "0x10"]),
        **dict.fromkeys(["$1 300", "5\n", "$", ""]),
    },
    parsing.parse_decimal: {" -1.5E2 ": -150, "1,000": None, "$5": None, ".": None},
    parsing.parse_integer: {
        **{"9223372036854775807": 2**63 - 1, " +007 ": 7, "-3": -3},
        **dict.fromkeys(["9223372036854775808", "1.0", "1e3", "\t1", ""]),
    },
    parsing.parse_date: {
        **{"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
        **dict.fromkeys(
            ["2025-02-29", "2021", "2020-1-5", "2020-01-05 ", "2020-01-05\n", "junk"]
        ),
    },
    parsing.parse_flag: {
        "t": True,
        "f": False,
        **dict.fromkeys(["T", "true", " t", ""]),
    },
    parsing.parse_bathrooms: {
        **{
            "1.5 baths": 1.5,
            "Half-bath": 0.5,
            "2 and a HALF": 0.5,
            "0 baths": 0,
            "1,5": 1,
        },
        **{"-2.": 2, "bath": None},
    },
    parsing.parse_text: {
        "N/A": None,
        "": None,
        " N/A": " N/A",
        "none": "none",
        "it's": "it's",
    },
}


@pytest.mark.parametrize("parser", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsers(spark, parser):
    cases = {**PARSER_CASES[parser], None: None}
    assert dict(zip(cases, evaluate(spark, parser, cases))) == cases


def test_parse_money_matches_reference_regex_for_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("1.e+- $,d", repeat=length)
    ]
    cleaned_texts = [text.replace("$", "").replace(",", "").strip() for text in texts]
    is_decimal = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?").fullmatch
    expected = [float(text) if is_decimal(text) else None for text in cleaned_texts]
    assert evaluate(spark, parsing.parse_money, texts) == expected


def test_strips_all_unicode_whitespace_and_preserves_other_characters(spark):
    separators = [
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c)[0] == "Z"
    ]
    whitespace = "".join(separators) + "\t\n\v\f\r\x85"
    non_whitespace = "\N{ZERO WIDTH SPACE}x\x00"
    texts = [f"{whitespace}a b{whitespace}", whitespace, non_whitespace, None]
    assert evaluate(spark, parsing.strip_white_space, texts) == [
        "a b",
        "",
        non_whitespace,
        None,
    ]


def test_parse_json_returns_null_for_malformed_input_or_schema_mismatch(spark):
    texts = [
        r'["a\"b", null]',
        "[]",
        '["a", "b"',
        '["a"] x',
        "['a']",
        '{"a": 1}',
        "",
        None,
    ]
    parsed = evaluate(spark, lambda name: parse_json(name, "array<string>"), texts)
    assert parsed == [['a"b', None], [], None, None, None, None, None, None]


@pytest.mark.parametrize(
    ("value", "half_even", "half_away"),
    [
        (0.125, 0.12, 0.13),
        (-0.125, -0.12, -0.13),
        (1.015, 1.01, 1.01),
        (1000 / 3, 333.33, 333.33),
    ],
)
def test_rounding_uses_binary_float_value(spark, value, half_even, half_away):
    assert evaluate_constant(spark, numeric.round_half_even(lit(value), 2)) == half_even
    assert evaluate_constant(spark, numeric.round_half_away(lit(value), 2)) == half_away


def test_clip_and_assign_band_preserve_nulls(spark):
    values = [0.0, 1.0, 5.0, 6.0, None]
    lower_bounds = {"few": 1, "many": 6}
    bands = evaluate(
        spark, lambda name: numeric.assign_band(name, lower_bounds), values, "double"
    )
    assert bands == [None, "few", "few", "many", None]
    clipped = [
        evaluate_constant(spark, numeric.clip(lit(v).cast("double"), 1.0, 5.0))
        for v in values
    ]
    assert clipped == [1, 1, 5, 5, None]


def test_distributions_match_closed_form_and_tabulated_values(spark):
    cases = [
        (probability.normal_tail(lit(6.5)), math.erfc(6.5 / math.sqrt(2)) / 2),
        (probability.normal_tail(lit(-1.0)), math.erfc(-1 / math.sqrt(2)) / 2),
        (probability.f_tail(lit(21.0), 2, lit(6)), 1 / 512),
        (probability.t_two_tails(lit(1.0), lit(1)), 0.5),
        (probability.t_critical(0.95, lit(1)), math.tan(0.475 * math.pi)),
        (probability.t_critical(0.95, lit(4)), 2.7764451052),
        (probability.t_critical(0.95, lit(10**11)), 1.9599639846),
    ]
    for expression, expected in cases:
        assert evaluate_constant(spark, expression) == pytest.approx(
            expected, rel=1e-9, abs=0
        )
    assert evaluate_constant(spark, probability.t_critical(0.95, lit(0))) is None


def test_great_circle_distances(spark):
    pairs = [
        (0.0, 0.0, 0.0, 90.0),
        (12.3, 134.6, -12.3, -45.4),
        (0.0, 179.5, 0.0, -179.5),
    ]
    points_df = create_literal_table(
        spark, pairs, "a double, b double, c double, d double"
    )
    distances = [
        row[0] for row in points_df.select(geo.great_circle_km("ab", "cd")).collect()
    ]
    assert distances == pytest.approx(
        [math.radians(degrees) * 6371 for degrees in (90, 180, 1)]
    )
