"""Posted mark text: the server's whole-number reading, the form's clamping and validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gradebook import schemas
from gradebook.functions.marks import (
    bad_mark_fields,
    clamp,
    decimal_number,
    mark_is_valid,
    total_of,
    whole_number,
)
from gradebook.operators import validation

CASES = [
    # text, whole-number value, decimal value, valid for a maximum of 15
    (None, None, None, True),
    ("", None, None, True),
    ("   ", None, None, True),
    ("7", 7.0, 7.0, True),
    (" 7 ", 7.0, 7.0, True),
    ("+7", 7.0, 7.0, True),
    ("007", 7.0, 7.0, True),
    ("-3", -3.0, -3.0, False),
    ("-0", 0.0, 0.0, True),
    ("7.5", None, 7.5, True),
    ("+7.50", None, 7.5, True),
    ("7.0", None, 7.0, True),
    ("8.25", None, 8.25, False),
    ("15", 15.0, 15.0, True),
    ("15.5", None, 15.5, False),
    ("16", 16.0, 16.0, False),
    ("7,5", None, None, False),
    ("1e1", None, None, False),
    ("NaN", None, None, False),
    ("seven", None, None, False),
    ("７", None, None, False),  # full-width digit
    ("٣", None, None, False),  # Arabic-Indic digit
    (".5", None, None, False),
    ("7.", None, None, False),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i INT, t STRING")
    rows = df.select(
        "i",
        whole_number("t").alias("whole"),
        decimal_number("t").alias("dec"),
        mark_is_valid("t", 15.0).alias("ok"),
        clamp(decimal_number("t"), 15.0).alias("clamped"),
    ).collect()
    return {r["i"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_readings(parsed, i):
    text, whole, dec, ok = CASES[i]
    r = parsed[i]
    assert r["whole"] == whole, text
    assert r["dec"] == dec, text
    assert r["ok"] is ok, text
    expected = None if dec is None else min(max(dec, 0.0), 15.0)
    assert r["clamped"] == expected, text


def test_bad_fields_in_form_order(spark):
    df = spark.createDataFrame(
        [("16", "5", "x", "10"), ("", None, "9.5", "10"), ("1", "6", "11", "-1")],
        "assignment_marks STRING, attendance_marks STRING, series_one STRING, series_two STRING",
    )
    cols = {c: F.col(c) for c in df.columns}
    got = [r[0] for r in df.select(bad_mark_fields(cols)).collect()]
    assert got == [
        ["assignment_marks", "series_one"],
        [],
        ["attendance_marks", "series_one", "series_two"],
    ]


def test_total_blank_as_zero_and_all_blank_null(spark):
    df = spark.createDataFrame(
        [(1.0, None, 2.5, None), (None, None, None, None), (15.0, 5.0, 10.0, 10.0)],
        "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE",
    )
    got = [r[0] for r in df.select(total_of("a", "b", "c", "d")).collect()]
    assert got == [3.5, None, 40.0]


def test_accepted_posts_need_no_list_of_faults(spark):
    posts = spark.createDataFrame([(1, None, "A1", "CS1", "7", "", "", "", None)], schemas.MARK_EDITS)
    accepted = validation.mark_posts(posts).where("accepted").select("adm", "subject", "new_series_one")
    assert "lambda" not in accepted._jdf.queryExecution().optimizedPlan().toString()
