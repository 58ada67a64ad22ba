"""Sentiment: expected stars, the word-list scorer, the scorer cache, batch inference."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starlens.functions.sentiment import MAX_TEXT_CHARS, expected_stars, prepared_text
from starlens.operators.inference import model_sentiment, predict_batches
from starlens.operators.sentiment import (
    latest_logits,
    lexicon_sentiment,
    logits_with_fallback,
)

from .models import WordListModel

TERMS = [(1, "good", 1, "en"), (2, "great", 1, "en"), (3, "excellent", 1, "en"),
         (4, "bad", -1, "en"), (5, "poor", -1, "en"), (6, "terrible", -1, "en"),
         (7, "awful", -1, "en"), (8, "excellent", 1, "fr"), (9, "super", 1, "de"),
         (10, "super", 1, "fr")]
TERMS_SCHEMA = "term_id bigint, term string, polarity int, lang string"


@pytest.mark.parametrize("logits,expected", [
    ([0.0] * 5, 3.0),
    ([math.log(1), math.log(2), math.log(3), math.log(4), math.log(10)], 4.0),
    ([1000.0, 0.0, 0.0, 0.0, 0.0], 1.0),
    ([-12915.0, 3.0, 3.0, 3.0, 640.0], 5.0),
    (None, None),
    ([], None),
    ([0.0, 0.0, 0.0, 0.0], None),
    ([0.0, None, 0.0, 0.0, 0.0], None),
    ([0.0, math.nan, 0.0, 0.0, 0.0], None),
    ([0.0, math.inf, 0.0, 0.0, 0.0], None),
    ([0.0, -math.inf, 0.0, 0.0, 0.0], None),
])
def test_expected_stars(spark, logits, expected):
    df = spark.createDataFrame([(logits,)], "l array<double>")
    got = df.select(expected_stars("l")).first()[0]
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, abs=1e-12)


def _clean(spark, bodies):
    return spark.createDataFrame([(f"R{i}", b) for i, b in enumerate(bodies)],
                                 "review_id string, review_body string")


LEXICON_CASES = [
    (None, 3.0), ("", 3.0), ("Good but bad.", 3.0), ("Good.", 3.905633),
    ("Great, excellent.", 4.451942), ("Terrible, awful.", 1.548058),
    ("GOOD.", 3.905633), ("super", 3.905633), ("goodness", 3.0),
    (" " * 1000 + "great", 3.0), ("   ", 3.0), ("good-great!bad", 3.905633),
    ("très bon, Fantástico", 3.0), ("goodgood good", 3.905633),
    ("\U00020BB7good", 3.0), ("good\U00020BB7", 3.0), ("\U0001F600good", 3.905633),
]


ROUTES = {"regex": False, "join": True}


@pytest.mark.parametrize("route", sorted(ROUTES))
def test_lexicon_scores(spark, route):
    terms = spark.createDataFrame(TERMS, TERMS_SCHEMA)
    clean = _clean(spark, [b for b, _ in LEXICON_CASES])
    out = lexicon_sentiment(clean, terms, by_join=ROUTES[route]).orderBy(
        F.expr("int(substring(review_id, 2))")).collect()
    assert len(out) == len(LEXICON_CASES)
    for (body, expected), row in zip(LEXICON_CASES, out):
        assert row["review_body"] == body
        assert row["sentiment_score"] == pytest.approx(expected, abs=1e-6), body


@pytest.mark.parametrize("route", sorted(ROUTES))
def test_lexicon_with_empty_and_odd_word_lists(spark, route):
    clean = _clean(spark, ["good bad", "", "n't good", "bad\nthing"])
    empty = spark.createDataFrame([], TERMS_SCHEMA)
    out = lexicon_sentiment(clean, empty, by_join=ROUTES[route])
    assert [r["sentiment_score"] for r in out.collect()] == [3.0, 3.0, 3.0, 3.0]
    odd = spark.createDataFrame([(1, "n't", -1, "en"), (2, "good", 1, "en"), (3, "good", -1, "xx"),
                                 (4, "bad\n", -1, "en")], TERMS_SCHEMA)
    out = lexicon_sentiment(clean, odd, by_join=ROUTES[route])
    assert [r["sentiment_score"] for r in out.collect()] == [3.0, 3.0, 3.0, 3.0]


def test_prepared_text_counts_code_points(spark):
    body = "é" * 999 + "😀" + "tail"
    row = spark.createDataFrame([(body,)], "b string").select(prepared_text("b")).first()
    assert row[0] == body[:1000]


def test_fallback_and_latest(spark):
    rows = [
        ("A", 1, "2020-01-01 00:00:00", [0.0] * 5),
        ("A", 2, "2020-01-01 00:00:00", [5.0, 0.0, 0.0, 0.0, 0.0]),  # same time, higher run
        ("A", 2, "2020-01-01 00:00:00", [0.0, 0.0, 0.0, 0.0, 5.0]),  # tie: smallest score wins
        ("B", 1, "2021-01-01 00:00:00", None),
        ("B", 1, "2019-01-01 00:00:00", [0.0] * 5),
        ("C", 1, "2020-01-01 00:00:00", [0.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, "review_id string, run_id bigint, scored_at string, "
                                     "logits array<double>").withColumn(
        "scored_at", F.col("scored_at").cast("timestamp"))
    fb = logits_with_fallback(df).collect()
    assert [r["status"] for r in fb] == ["scored", "scored", "scored", "error", "scored", "error"]
    assert all(1.0 <= r["sentiment_score"] <= 5.0 for r in fb)
    latest = {r["review_id"]: r for r in latest_logits(df).collect()}
    assert latest["A"]["run_id"] == 2 and latest["A"]["sentiment_score"] < 1.1
    assert latest["B"]["status"] == "error" and latest["B"]["sentiment_score"] == 3.0
    assert latest["C"]["status"] == "error"


class _Flaky:
    """A made-up model that fails on any text containing 'boom'."""

    def __call__(self, texts):
        if any("boom" in t for t in texts):
            raise RuntimeError("inference failed")
        return [[0.0, 0.0, 0.0, 0.0, float(len(t) % 3)] for t in texts]


def test_batch_failure_costs_only_its_row():
    texts = pd.Series(["a", "boom", None, "abc", "ab"])
    out = predict_batches(texts, _Flaky(), batch_size=2)
    assert out[1] is None and out[2] is None
    assert out[0] == [0.0, 0.0, 0.0, 0.0, 1.0] and out[3] == [0.0, 0.0, 0.0, 0.0, 0.0]


def test_model_sentiment_matches_lexicon(spark):
    terms = spark.createDataFrame(TERMS, TERMS_SCHEMA)
    weights = tuple(sorted({("good", 1), ("great", 1), ("excellent", 1), ("bad", -1),
                            ("poor", -1), ("terrible", -1), ("awful", -1), ("super", 1)}))
    clean = _clean(spark, [b for b, _ in LEXICON_CASES])
    for batch in (1, 3, 100):
        got = model_sentiment(clean, WordListModel(weights), batch_size=batch, max_chars=MAX_TEXT_CHARS,
                              status_output="status").collect()
        want = lexicon_sentiment(clean, terms).collect()
        assert [r["review_id"] for r in got] == [r["review_id"] for r in want]
        for g, w in zip(got, want):
            assert g["sentiment_score"] == pytest.approx(w["sentiment_score"], abs=1e-9)
        assert [r["status"] for r in got][:2] == ["empty", "empty"]
