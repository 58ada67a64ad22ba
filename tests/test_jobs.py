"""The batch trust job end to end: tables, counts, funnel laws, reruns, reports."""

import pytest
from pyspark.sql import functions as F

from starlens.operators import reports
from starlens.operators.scoring import TrustTables
from starlens.plans import trust_job
from starlens.schema import RAW_REVIEW_SCHEMA
from starlens.sources.reviews import read_review_logits, read_review_rows, read_sentiment_terms

from .conftest import data_root


@pytest.mark.parametrize("variant", ["lexicon", "cached"])
def test_trust_job_publishes_and_reruns(spark, variant):
    d = f"{data_root()}/odd"
    raw = read_review_rows(spark, d)
    config = trust_job.TrustJobConfig(namespace=f"job_test_{variant}")
    if variant == "lexicon":
        run = lambda: trust_job.review_trust_job(raw, read_sentiment_terms(spark, d), config)
    else:
        run = lambda: trust_job.cached_trust_job(raw, read_review_logits(spark, d), config)
    first = run()
    counts = {r["table_name"]: r["row_count"] for r in first.table_counts().collect()}
    assert set(counts) == set(trust_job.OUTPUT_TABLES)
    assert counts["review_master"] == counts["master_trust_score"] > 0

    funnel = first.funnel.first()
    assert (funnel["raw_rows"] >= funnel["standardized_rows"] >= funnel["us_rows"]
            >= funnel["clean_rows"] == funnel["master_rows"] == counts["master_trust_score"])

    scores = first.master.agg(F.min("final_product_score"), F.max("final_product_score")).first()
    assert 1.0 <= scores[0] <= scores[1] <= 5.0
    nulls = first.master.where(F.col("product_parent").isNull() &
                               F.col("final_company_score").isNotNull()).count()
    assert nulls == 0

    with_status = {"sentiment_status_counts"} if variant == "cached" else set()
    assert set(first.reports) == {"top_categories", "rating_distribution", "product_score_histogram",
                                  "company_score_histogram", "category_trust_scores"} | with_status
    assert first.reports["top_categories"].count() <= 10
    assert first.reports["category_trust_scores"].count() <= 15

    again = {r["table_name"]: r["row_count"] for r in run().table_counts().collect()}
    assert again == counts


def test_funnel_counts_what_was_written(spark, monkeypatch):
    d = f"{data_root()}/odd"
    raw, terms = read_review_rows(spark, d), read_sentiment_terms(spark, d)
    config = trust_job.TrustJobConfig(namespace="job_test_funnel")
    expected = reports.stage_funnel(raw).first()
    assert trust_job.review_trust_job(raw, terms, config).funnel.first() == expected

    # A join that loses the rows without a parent company shows in the last stage only.
    whole = TrustTables.master_scores
    monkeypatch.setattr(TrustTables, "master_scores",
                        lambda self, *args: whole(self, *args).where("product_parent is not null"))
    broken = trust_job.review_trust_job(raw, terms, config).funnel.first()
    assert broken[:4] == expected[:4] and 0 < broken["master_rows"] < expected["master_rows"]


def test_job_without_reviews(spark):
    terms = read_sentiment_terms(spark, f"{data_root()}/odd")
    config = trust_job.TrustJobConfig(namespace="job_test_empty")
    result = trust_job.review_trust_job(spark.createDataFrame([], RAW_REVIEW_SCHEMA), terms, config)
    assert tuple(result.funnel.first()) == (0, 0, 0, 0, 0)
    assert result.master.count() == 0


def test_missing_columns_fail_before_any_job(spark):
    raw = spark.createDataFrame([("US",)], "marketplace string")
    with pytest.raises(ValueError, match="lacks columns"):
        trust_job.review_trust_job(raw, raw, publish=False)


def test_rollup_reports_equal_reports_over_master_rows(spark):
    d = f"{data_root()}/odd"
    result = trust_job.review_trust_job(read_review_rows(spark, d), read_sentiment_terms(spark, d),
                                        trust_job.TrustJobConfig(namespace="job_test_reports"))
    master = result.master

    def rows(df):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                       for r in df.collect()), key=repr)

    assert rows(result.reports["top_categories"]) == rows(reports.top_categories(master))
    assert rows(result.reports["product_score_histogram"]) == rows(
        reports.product_score_histogram(master))
    assert rows(result.reports["company_score_histogram"]) == rows(
        reports.company_score_histogram(master))
    assert rows(result.reports["category_trust_scores"]) == rows(
        reports.category_trust_scores(master))
    assert rows(result.reports["rating_distribution"]) == rows(
        reports.rating_distribution(result.tables["review_master"]))
