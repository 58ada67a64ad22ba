"""Scoring the backlog appends to the cache and empties the backlog."""

from pyspark.sql import functions as F

from starlens.operators.inference import logits_udf
from starlens.operators.quality import clean_reviews
from starlens.operators.sentiment import latest_logits, sentiment_backlog
from starlens.operators.standardize import standardize_reviews
from starlens.plans import folder_jobs
from starlens.plans.incremental_scoring import open_cache, score_backlog
from starlens.sources.reviews import read_review_logits, read_review_rows

from .conftest import data_root
from .models import WordListModel


def _scorer(rows):
    return rows.withColumn("logits", logits_udf(WordListModel((("good", 1), ("bad", -1))))("review_body"))


def test_backlog_scored_once_and_appended(spark):
    d = f"{data_root()}/odd"
    clean = clean_reviews(standardize_reviews(read_review_rows(spark, d)))
    before = open_cache(read_review_logits(spark, d), "incremental_test")
    known, last = before.count(), before.agg(F.max("run_id"), F.max("scored_at")).first()
    pending = sentiment_backlog(clean, latest_logits(before)).count()
    assert pending > 0

    appended = score_backlog(clean, "incremental_test", _scorer)
    assert appended.count() == appended.select("review_id").distinct().count() == pending
    assert appended.where((F.col("run_id") <= last[0]) | (F.col("scored_at") <= F.lit(last[1]))).count() == 0
    cache = spark.table("incremental_test.scorer_cache")
    assert cache.count() == known + pending
    assert sentiment_backlog(clean, latest_logits(cache)).count() == 0
    assert spark.table("incremental_test.scored_texts").count() == pending
    assert [r["failed_texts"] for r in spark.table("incremental_test.scoring_runs").collect()] == [0]
    # A second run finds nothing left to score.
    assert score_backlog(clean, "incremental_test", _scorer).count() == 0


def test_failed_texts_stay_in_the_backlog(spark):
    reviews = spark.createDataFrame([("A", "fine"), ("B", "x" * 3000), ("B", "y"), ("C", ""), (None, "lost")],
                                    "review_id string, review_body string")
    none = spark.createDataFrame([], "review_id string, run_id bigint, scored_at timestamp, logits array<double>")
    open_cache(none, "failing_test")

    def scorer(rows):
        # A made-up model that gives no valid answer for the text "fine".
        value = F.when(F.col("review_body") == "fine", F.lit(float("nan"))).otherwise(F.char_length("review_body"))
        return rows.withColumn("logits", F.array(*[value.cast("double")] * 5))

    first = {r["review_id"]: r["logits"] for r in score_backlog(reviews, "failing_test", scorer).collect()}
    assert first == {"A": None, "B": [3000.0] * 5}
    assert [r["review_id"] for r in score_backlog(reviews, "failing_test", scorer).collect()] == ["A"]


def test_job_learns_a_model_and_scores_the_backlog(spark):
    d = f"{data_root()}/odd"
    expected = folder_jobs.sentiment_backlog(spark, d).select("review_id")
    scored = folder_jobs.backlog_scoring(spark, d, "backlog_job_test")
    assert scored.count() == expected.count() and expected.exceptAll(scored.select("review_id")).count() == 0
