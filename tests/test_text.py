"""Tests for spreadsheet text rendering and Unicode normalization of codes."""

import math
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from snapgrid.functions.text import cast_to_strings, render_text
from snapgrid.operators.columns import create_local_table
from snapgrid.operators.spelling import UnicodeNormalizer
from tests.compare import assert_same_rows, get_physical_plan


def assert_rendered_like_python(spark, numbers):
    rendered = render_text(
        create_local_table(spark, [(n,) for n in numbers], "n double")
    ).collect()
    assert [row.n for row in rendered] == [
        "" if math.isnan(n) else repr(n) for n in numbers
    ]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(), min_size=50))
def test_doubles_render_as_shortest_round_trip_string(spark, numbers):
    assert_rendered_like_python(spark, numbers)


def test_renders_doubles_near_scientific_notation_thresholds(spark):
    rng = random.Random(0)
    boundaries = [
        math.nextafter(n, toward)
        for n in (1e-4, 1e-3, 1e7, 1e15, 1e16)
        for toward in (0, n)
    ]
    powers = [2.0**n for n in range(-1074, 1024)] + [
        float(f"2e{n}") for n in range(-320, 308)
    ]
    typical_values = [
        round(10 ** rng.uniform(-4, 17), rng.randint(0, 9)) for _ in range(5000)
    ]
    assert_rendered_like_python(
        spark, [*boundaries, *powers, *typical_values, *(-n for n in typical_values)]
    )


def test_rendering_common_doubles_uses_whole_stage_codegen(spark):
    plan = get_physical_plan(render_text(spark.range(9).selectExpr("id / 7 AS n")))
    assert re.search(r"Project \[codegen id : \d+\]\n.*decimal\(38,20\)", plan)


def test_renders_non_double_types_and_missing_values(spark):
    schema = "`a.b` long, text string, small float"
    df = create_local_table(
        spark, [(4, " x\n", 0.1), (None, None, float("nan"))], schema
    )
    assert_same_rows(render_text(df), [("4", " x\n", "0.1"), ("", "", "")])
    assert_same_rows(
        cast_to_strings(df, ["small"]), [(4, " x\n", "0.1"), (None, None, None)]
    )


def test_code_normalization_changes_only_width_padding_and_ascii_case(spark):
    cases = [
        ("\u3000００１ａ\t", "001A"),
        ("ｶﾞé b", "ガé B"),
        ("ß", "ß"),
        ("", ""),
        (None, None),
    ]
    codes = create_local_table(spark, cases, "code string")
    normalizer = UnicodeNormalizer.of(codes.union(codes), ["code"])
    assert normalizer.forms.count() == 3
    assert_same_rows(normalizer.with_normal_form(codes, "code", "normal"), cases)
