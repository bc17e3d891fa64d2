"""Text cleaning, date parsing and name building on odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casetally.functions.dates import parse_mdy, week_block
from casetally.functions.text import clean_text, full_name, not_in

DATES = [
    ("3/5/2021", dt.date(2021, 3, 5)),
    ("03/05/2021", dt.date(2021, 3, 5)),
    ("  3/5/2021  ", dt.date(2021, 3, 5)),
    ("3/5/21", dt.date(2021, 3, 5)),
    ("12/31/69", dt.date(1969, 12, 31)),
    ("1/1/68", dt.date(2068, 1, 1)),
    ("Mar 5, 2021", dt.date(2021, 3, 5)),
    ("March 5, 2021", dt.date(2021, 3, 5)),
    ("sep 30, 2020", dt.date(2020, 9, 30)),
    ("2/29/2020", dt.date(2020, 2, 29)),
    ("2/29/2021", None),
    ("2/30/2021", None),
    ("13/1/2021", None),
    ("2021-03-05", None),
    ("Sept 5, 2021", None),
    ("TBD", None),
    ("not a date", None),
    ("NA", None),
    ("", None),
    (None, None),
]


def test_parse_mdy(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "raw string")
    got = [r.d for r in df.select(parse_mdy("raw").alias("d")).collect()]
    assert got == [want for _, want in DATES]


def test_clean_text(spark):
    values = ["  Ada Voss ", "NA", "", "   ", None, "na", "Zoë O'Neil-Brown"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.c for r in df.select(clean_text("v").alias("c")).collect()]
    assert got == ["Ada Voss", None, None, None, None, "na", "Zoë O'Neil-Brown"]


def test_full_name_writes_missing_parts_as_na(spark):
    df = spark.createDataFrame([("Hal", None), (None, "Roe"), ("Ada", "Voss")], "f string, l string")
    assert [r.n for r in df.select(full_name("f", "l").alias("n")).collect()] == ["Hal NA", "NA Roe", "Ada Voss"]


def test_not_in_keeps_missing_values(spark):
    df = spark.createDataFrame([("L2",), (None,), ("Small",)], "team string")
    assert [r.team for r in df.where(not_in("team", ["L2"])).collect()] == [None, "Small"]


@pytest.mark.parametrize(
    "day,week", [(dt.date(2021, 1, 1), 1), (dt.date(2021, 1, 7), 1), (dt.date(2021, 1, 8), 2), (dt.date(2020, 12, 31), 53)]
)
def test_week_block(spark, day, week):
    df = spark.createDataFrame([(day,)], "d date")
    assert df.select(week_block("d").alias("w")).first().w == week
