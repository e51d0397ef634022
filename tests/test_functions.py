"""Tests for column expressions against hand-computed values."""

import re

import pytest
from pyspark.sql import functions as F

from skiprank.functions import labels, numbers, text
from skiprank.functions.draws import uniform
from skiprank.operators.codes import STANDARD_CODES
from tests.support import make_df

CASES = {
    "strip": (
        text.strip,
        {"\u00a0 a\tb \n": "a\tb", "\u2003": "", "a": "a", None: None},
    ),
    "words": (text.words, {" a\u00a0b,\tc ": ["a", "b,", "c"], " ": []}),
    "last_word": (text.last_word, {"Urea in Urine\t": "Urine", " ": "", None: ""}),
    "tokens": (
        text.tokens,
        {
            "Protein C [Mass/volume] é2": ["protein", "mass", "volume", "é2"],
            "C": [],
            None: [],
        },
    ),
    "keywords": (text.keywords, {"In β-amine in b12": ["in", "amine", "b"], "%": []}),
    "file_name": (labels.file_name, {"Urea in\tUrine ": "urea_in\turine_.csv"}),
    "query_from_file_name": (labels.query_from_file_name, {"a_b.csv.csv": "a b"}),
    "sheet_name": (labels.sheet_name, {"😀" * 40: "😀" * 31}),
    "query_from_banner": (
        labels.query_from_banner,
        {
            " Query:Query:\u00a0A  b ": "A  b",
            "query: a": "query: a",
            "Query: ": None,
            None: None,
        },
    ),
    "parse_decimal": (
        numbers.parse_decimal,
        {
            "-2e-3": -0.002,
            "1.": 1.0,
            "+.5": 0.5,
            " 1": None,
            "1\n": None,
            "NaN": None,
            ".": None,
        },
    ),
    "parse_integer": (
        numbers.parse_integer,
        {"+07": 7, "1.0": None, "9" * 20: None, "٣": None},
    ),
    "parse_flag": (
        numbers.parse_flag,
        {"tRUE": True, "FALSE": False, "1": None, "true ": None},
    ),
    "spelled_out_system": (
        lambda _: F.col("system_text"),
        {
            "Ser/Plas": "serum plasma",
            "BLD / x": "blood x",
            "Bld^BPU": "bld^bpu",
            " ": "",
            None: "",
        },
    ),
}


def apply_column_function(spark, function, values):
    df = make_df(spark, [(value,) for value in values], "system string")
    df = STANDARD_CODES.spell_out(df, ["system"])
    return dict(df.select("system", function(F.col("system"))).collect())


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    function, expected = CASES[name]
    assert apply_column_function(spark, function, expected) == expected


def test_strip_runs_in_linear_time_on_long_inner_whitespace(spark):
    value = "a" + " " * 300_000 + "b"
    assert apply_column_function(spark, text.strip, [value + " "]) == {
        value + " ": value
    }


def test_path_labels_are_filesystem_safe_and_unique(spark):
    texts = ["a b", "a_b", "A b", "../..", "", "検" * 500, "検" * 501]
    path_labels = list(apply_column_function(spark, labels.path_label, texts).values())
    assert len(set(path_labels)) == len(texts)
    assert all(re.fullmatch("[a-z0-9_-]{1,120}", label) for label in path_labels)


def test_random_values_are_uniform_and_uncorrelated_across_seeds_and_salts(spark):
    a = uniform(1, "x", "id")
    b = uniform(2, "x", "id")
    c = uniform(1, "y", "id")
    agg_exprs = (
        F.min(a),
        F.max(a),
        F.avg(a),
        F.corr(a, b),
        F.corr(a, c),
        F.corr(a, "id"),
    )
    minimum, maximum, mean, *correlations = spark.range(50_000).agg(*agg_exprs).first()
    assert 0 <= minimum < maximum < 1 and mean == pytest.approx(0.5, abs=0.01)
    assert correlations == pytest.approx([0, 0, 0], abs=0.02)
