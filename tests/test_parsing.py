"""Literal cases of the lenient parsers and the standardization rules."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions.parsing import (
    bucket_marketplace,
    default_category,
    default_votes,
    lenient_int,
    rating_from_text,
    strict_date,
    trim_spaces,
)
from starlens.operators.standardize import standardize_reviews
from starlens.schema import RAW_REVIEW_SCHEMA, REVIEW_COLUMNS

CASES = [
    # text, lenient int, rating, votes
    ("4", 4, 4, 4),
    ("4.7", 4, 4, 4),
    (" 4 ", 4, 4, 4),
    ("+4", 4, 4, 4),
    ("12.0", 12, 5, 12),
    ("0", 0, 1, 0),
    ("0.5", 0, 1, 0),
    ("-0.5", 0, 1, 0),
    ("-2", -2, 1, -2),
    ("7", 7, 5, 7),
    ("abc", None, None, None),
    ("1e1", None, None, None),
    ("1e3", None, None, None),
    ("NaN", None, None, None),
    ("12,000", None, None, None),
    ("-", None, None, None),
    ("n/a", None, None, None),
    ("five", None, None, None),
    ("99999999999", None, None, None),
    ("\t4", None, None, None),
    ("4\n", None, None, None),
    (None, None, None, 0),
]


def test_numeric_parsers(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
    got = df.select(lenient_int("s"), rating_from_text("s"), default_votes("s")).collect()
    for case, row in zip(CASES, got):
        assert tuple(row) == case[1:], case


@pytest.mark.parametrize("text,expected", [
    ("2015-08-31", datetime.date(2015, 8, 31)),
    ("2012-02-29", datetime.date(2012, 2, 29)),
    ("2011-02-30", None),
    ("2015-8-3", None),
    ("2015-08-31 10:00:00", None),
    (" 2015-08-31", None),
    ("31/08/2015", None),
    (None, None),
])
def test_strict_date(spark, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(strict_date("s")).first()
    assert row[0] == expected


def test_text_rules(spark):
    rows = [("US", "  a b ", " Toys "), ("us", "\tt", None), (None, None, "   "), (" US", "x", "BOOKS")]
    df = spark.createDataFrame(rows, "m string, t string, c string")
    got = df.select(bucket_marketplace("m"), trim_spaces("t"), default_category("c")).collect()
    assert [tuple(r) for r in got] == [
        ("US", "a b", "Toys"), ("OTHER", "\tt", "unknown"), ("OTHER", None, ""), ("OTHER", "x", "BOOKS")
    ]


def test_standardize_keeps_order_rows_and_extra_columns(spark):
    base = {c: None for c in REVIEW_COLUMNS}
    rows = [dict(base, product_id="P1", star_rating="3", extra="x"),
            dict(base, product_id="P1", star_rating="3", extra="x"),
            dict(base, product_id=None, star_rating="3", extra="y")]
    schema = T.StructType([*RAW_REVIEW_SCHEMA.fields, T.StructField("extra", T.StringType())])
    df = spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)
    out = standardize_reviews(df)
    assert out.columns == [*REVIEW_COLUMNS, "extra"]
    got = out.collect()
    assert len(got) == 2
    assert got[0]["helpful_votes"] == 0 and got[0]["marketplace"] == "OTHER"
    assert got[0]["product_category"] == "unknown"


def test_standardize_starts_no_job(spark):
    df = spark.createDataFrame([], RAW_REVIEW_SCHEMA)
    before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    standardize_reviews(df).select(F.col("star_rating"))
    assert spark.sparkContext.statusTracker().getJobIdsForGroup() == before
