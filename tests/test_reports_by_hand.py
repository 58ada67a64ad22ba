"""Small reports compared with rows worked out by hand from made-up reviews."""

import datetime

import pytest
from pyspark.sql import functions as F

from starlens.operators import profiling, reports, scoring, sentiment
from starlens.plans import trust_job
from starlens.schema import RAW_REVIEW_SCHEMA, REVIEW_COLUMNS

# id, product, parent, category, stars, sentiment, date, verified, vine
REVIEWS = [
    ("A", "P1", "C1", "Books", 5, 4.0, "2014-12-31", "Y", "N"),
    ("B", "P1", "C1", "Books", 2, 4.0, "2015-01-01", "N", "N"),
    ("C", "P2", "C1", "Toys", 4, 3.0, "2015-01-31", "Y", "Y"),
    ("D", "P3", None, "Toys", 1, 2.0, "2015-02-01", None, "N"),
]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(
        REVIEWS, "review_id string, product_id string, product_parent string, product_category string, "
                 "star_rating int, sentiment_score double, day string, verified_purchase string, vine string"
    ).withColumn("review_date", F.to_date("day")).withColumn("review_body", F.lit("text"))


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_trends(scored):
    assert rows(reports.yearly_trend(scored)) == [(2014, 1, 5.0), (2015, 3, 2.333333333)]
    assert rows(reports.monthly_trend(scored)) == [(2014, 12, 1, 5.0), (2015, 1, 2, 3.0), (2015, 2, 1, 1.0)]
    assert rows(reports.category_sentiment_trend(scored)) == [
        ("Books", 2014, 1, 4.0), ("Books", 2015, 1, 4.0), ("Toys", 2015, 2, 2.5)]


def test_purchase_kinds_and_gap(scored):
    assert rows(reports.verified_ratings(scored)) == [("N", 1, 2.0), ("Y", 2, 4.5), (None, 1, 1.0)]
    assert rows(reports.vine_ratings(scored)) == [("N", 3, 2.666666667), ("Y", 1, 4.0)]
    assert rows(reports.sentiment_rating_gap(scored)) == [
        ("Books", 2, 3.5, 4.0, 0.5, 0.5), ("Toys", 2, 2.5, 2.5, 0.0, 0.0)]


def test_product_and_cached_scores(spark, scored):
    assert rows(scoring.average_product_rating(scored)) == [("P1", 3.5, 2), ("P2", 4.0, 1), ("P3", 1.0, 1)]
    latest = spark.createDataFrame([("A", 5.0, "scored"), ("B", 3.0, "error")],
                                   "review_id string, sentiment_score double, status string")
    assert rows(sentiment.sentiment_status_counts(scored, latest)) == [("error", 3, 0.75), ("scored", 1, 0.25)]
    trust = scoring.TrustTables.from_rollup(sentiment.cached_score_rollup(scored, latest))
    assert rows(trust.product_scores()) == [
        ("P1", 3.5, 4.0, 3.65), ("P2", 4.0, 3.0, 3.7), ("P3", 1.0, 3.0, 1.6)]
    # C1: product means 3.5, 3.5 and 4.0; sentiments 5, 3 and 3.
    assert rows(trust.company_scores()) == [("C1", 3.666666667, 3.666666667, 3.666666667), (None, 1.0, 3.0, 1.6)]


def _raw(spark, *changes):
    base = dict.fromkeys(REVIEW_COLUMNS) | {
        "marketplace": "US", "review_id": "A", "product_id": "P1", "product_parent": "C1", "product_title": "Lamp",
        "product_category": "Home", "star_rating": "4", "review_body": "fine", "review_date": "2015-03-01"}
    return spark.createDataFrame([tuple((base | c)[n] for n in REVIEW_COLUMNS) for c in changes], RAW_REVIEW_SCHEMA)


def test_distinct_reviews_keep_differing_versions(spark):
    raw = _raw(spark, {}, {}, {"review_body": "fine!"}, {"review_id": None}, {"review_id": None})
    assert sorted((r["review_id"] or "", r["review_body"]) for r in profiling.distinct_reviews(raw).collect()) == [
        ("", "fine"), ("A", "fine"), ("A", "fine!")]


def test_published_tables_hold_the_scores(spark):
    raw = _raw(spark, {}, {"review_id": "B", "star_rating": "2", "review_body": ""},
               {"review_id": "C", "product_id": "P2", "product_parent": None}, {"marketplace": "UK"})
    logits = spark.createDataFrame([("A", 1, datetime.datetime(2020, 1, 1), [0.0, 0.0, 0.0, 0.0, 800.0])],
                                   "review_id string, run_id bigint, scored_at timestamp, logits array<double>")
    trust_job.cached_trust_job(raw, logits, trust_job.TrustJobConfig(namespace="by_hand"))
    table = lambda name: rows(spark.table(f"by_hand.{name}"))
    assert sorted(r["review_id"] for r in spark.table("by_hand.review_master").collect()) == ["A", "B", "C"]
    assert table("product_scores") == [("P1", 3.0, 4.0, 3.3), ("P2", 4.0, 3.0, 3.7)]
    assert table("parent_scores") == [("C1", 3.0, 4.0, 3.3), (None, 4.0, 3.0, 3.7)]
    assert table("master_trust_score") == [
        ("P1", "C1", "Lamp", "Home", 3.0, 3.0, 3.3, 3.3), ("P1", "C1", "Lamp", "Home", 3.0, 5.0, 3.3, 3.3),
        ("P2", None, "Lamp", "Home", 4.0, 3.0, 3.7, None)]
    assert table("stage_funnel") == [(4, 4, 3, 3, 3)]
    assert table("sentiment_status_counts") == [("empty", 1, 0.333333333), ("error", 1, 0.333333333),
                                                ("scored", 1, 0.333333333)]
