"""Trust scores per parent's products and per month, and stale scorings, against hand-computed rows."""

import datetime
import hashlib
import os

import pytest

from starlens.operators.scoring import TrustTables, product_trust_history
from starlens.operators.sentiment import stale_scorings
from starlens.plans import folder_jobs

SCORED = ("product_id string, product_parent string, product_category string, star_rating int, "
          "sentiment_score double, review_date date")


def _day(month):
    return datetime.date(2015, month, 9)


def test_parent_scores_by_product(spark):
    # A scores 0.7 * 4 + 0.3 * 4 = 4.0; B scores 0.7 * 1 + 0.3 * 2 = 1.3.
    rows = [("A", "X", "c", 4, 4.0, _day(1))] * 3 + [("B", "X", "d", 1, 2.0, _day(1)), ("A", None, "c", 4, 4.0, _day(1))]
    found = {r[0]: tuple(r)[1:] for r in TrustTables(spark.createDataFrame(rows, SCORED)).parent_scores_by_product().collect()}
    assert found["X"] == pytest.approx((2, 2.65, 3.325, 0.75))
    assert found[None] == pytest.approx((1, 4.0, 4.0, 1.0))


def test_product_trust_history(spark):
    rows = [("A", "X", "c", 5, 3.0, _day(1)), ("A", "X", "c", 2, 3.0, _day(3))]
    found = product_trust_history(spark.createDataFrame(rows, SCORED)).orderBy("month").collect()
    assert [(r["month"], r["month_reviews"], r["review_count"]) for r in found] == [
        (datetime.date(2015, 1, 1), 1, 1), (datetime.date(2015, 3, 1), 1, 2)]
    assert [r["final_product_score"] for r in found] == pytest.approx([4.4, 3.35])


def test_stale_scorings(spark):
    at = datetime.datetime(2015, 1, 1)
    clean = spark.createDataFrame([("same", "text"), ("new", "Text"), ("new", "Text"), ("new", "a"), ("either", "old"),
                                   ("either", "text"), ("empty", ""), ("unseen", "x"), (None, "x"), ("error", "x")],
                                  "review_id string, review_body string")
    ids = ["same", "new", "either", "empty", "error"]
    latest = spark.createDataFrame([(i, 2, at, "error" if i == "error" else "scored") for i in [*ids, "unseen"]],
                                   "review_id string, run_id long, scored_at timestamp, status string")
    known = hashlib.sha256(b"text").hexdigest()
    seen = spark.createDataFrame([(i, 2, 4, known) for i in ids] * 2 + [("same", 1, 3, "0")],
                                 "review_id string, run_id long, text_chars int, text_sha256 string")
    assert [(r[0], r[1], r[3], r[4]) for r in stale_scorings(clean, latest, seen).collect()] == [
        ("new", 2, 4, "Text")]  # capitals come first in code point order


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_views_agree_with_the_score_tables(spark, scale):
    folder = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    scores = {r["product_id"]: r["final_product_score"] for r in folder_jobs.product_scores(spark, folder).collect()}
    last = {r["product_id"]: r["final_product_score"]
            for r in folder_jobs.product_trust_history(spark, folder).orderBy("month").collect()}
    assert last == pytest.approx(scores)
    companies = folder_jobs.company_scores(spark, folder).count()
    assert folder_jobs.parent_scores_by_product(spark, folder).count() == companies
    backlog = {r[0] for r in folder_jobs.sentiment_backlog(spark, folder).select("review_id").collect()}
    stale = [r[0] for r in folder_jobs.stale_scorings(spark, folder).collect()]
    assert len(stale) == len(set(stale)) and not backlog & set(stale)
