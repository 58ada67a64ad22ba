"""Trust scores on the five-review example, reports, and the salted lookup join."""

import pytest
from pyspark.sql import functions as F

from starlens.operators import reports
from starlens.operators.joins import lookup_join
from starlens.operators.scoring import TrustTables, top_trusted_companies, top_trusted_products

FIVE = [
    ("A", "X", "Books", 5, 4.5),
    ("A", "X", "Books", 4, 3.5),
    ("A", "X", "Books", 3, 4.0),
    ("B", "X", "Toys", 1, 2.0),
    ("C", None, "Toys", 2, 3.0),
]
SCHEMA = ("product_id string, product_parent string, product_category string, "
          "star_rating int, sentiment_score double")


def _scored(spark):
    return spark.createDataFrame(FIVE, SCHEMA).withColumn(
        "product_title", F.concat(F.lit("title "), F.col("product_id")))


@pytest.mark.parametrize("rows_per_task", [2_000_000, 1])
def test_five_row_example(spark, rows_per_task):
    t = TrustTables(_scored(spark))
    products = {r["product_id"]: r for r in t.product_scores().collect()}
    assert products["A"]["final_product_score"] == pytest.approx(4.0)
    assert products["B"]["final_product_score"] == pytest.approx(1.3)
    assert products["C"]["final_product_score"] == pytest.approx(2.3)
    companies = {r["product_parent"]: r for r in t.company_scores().collect()}
    assert companies["X"]["average_product_rating"] == pytest.approx(3.25)
    assert companies["X"]["sentiment_score"] == pytest.approx(3.5)
    assert companies["X"]["final_company_score"] == pytest.approx(3.325)
    assert companies[None]["final_company_score"] == pytest.approx(2.3)

    master = t.master_scores(rows_per_task=rows_per_task).collect()
    assert len(master) == 5
    by = sorted((r["product_id"], r["sentiment_score"], r["final_product_score"],
                 r["final_company_score"]) for r in master)
    assert by[0][2] == pytest.approx(4.0) and by[0][3] == pytest.approx(3.325)
    assert by[3][:2] == ("B", 2.0) and by[3][3] == pytest.approx(3.325)
    assert by[4][0] == "C" and by[4][3] is None

    cat = {r["product_category"]: r for r in
           reports.category_trust_scores(t.master_scores()).collect()}
    assert cat["Books"]["avg_product_score"] == pytest.approx(4.0)
    assert cat["Toys"]["avg_product_score"] == pytest.approx(1.8)
    assert cat["Toys"]["avg_company_score"] == pytest.approx(3.325)


def test_weights_used_as_given(spark):
    t = TrustTables(_scored(spark), rating_weight=1.0, sentiment_weight=1.0)
    a = [r for r in t.product_scores().collect() if r["product_id"] == "A"][0]
    assert a["final_product_score"] == pytest.approx(8.0)


def test_top_trusted(spark):
    t = TrustTables(_scored(spark))
    assert [r["product_id"] for r in top_trusted_products(t.product_scores(), 2).collect()] == ["A", "C"]
    assert [r["product_parent"] for r in top_trusted_companies(t.company_scores()).collect()] == ["X"]


def test_salted_join_equals_plain_join(spark):
    big = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"),
        F.col("id"))
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    lookup = counts.withColumn("v", F.length(F.coalesce("k", F.lit(""))))
    plain = lookup_join(big, lookup.drop("n"), ["k"], null_safe_keys=["k"])
    salted = lookup_join(big, lookup, ["k"], key_counts="n", null_safe_keys=["k"], rows_per_task=100)
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, salted.collect()), key=repr)
    assert salted.count() == 5000


def test_rating_distribution_rounds_half_to_even(spark):
    ratings = [1] + [5] * 15
    clean = spark.createDataFrame([(r,) for r in ratings], "star_rating int")
    got = {r["star_rating"]: r for r in reports.rating_distribution(clean).collect()}
    assert got[1]["percentage"] == 6.2 and got[1]["total"] == 16
    assert got[5]["percentage"] == 93.8
    three = spark.createDataFrame([(2,)] * 3 + [(4,)] * 13, "star_rating int")
    got = {r["star_rating"]: r["percentage"] for r in reports.rating_distribution(three).collect()}
    assert got[2] == 18.8


def test_histogram_edges(spark):
    # 1.2499999999 and 1.25 - 1e-10 lie within 1e-9 of the 1.25 edge, so on it.
    scores = [1.0, 1.2499999999, 1.25 - 1e-10, 1.2499, 5.0, 5.0 + 1e-10, 0.5, 5.5, None, 3.0]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    got = {r["bin_start"]: r["review_count"] for r in reports.score_histogram(df, "s").collect()}
    assert got == {1.0: 2, 1.25: 2, 4.75: 2, 3.0: 1}


def test_top_categories_ties(spark):
    rows = [("b",), ("a",), ("c",), ("c",), ("",), ("unknown",)]
    df = spark.createDataFrame(rows, "product_category string")
    got = [(r["rank"], r["product_category"]) for r in reports.top_categories(df, 3).collect()]
    assert got == [(1, "c"), (2, ""), (3, "a")]


def test_prolific_reviewers_against_brute_force(spark):
    rows = ([("c1", "P1", 5)] * 4 + [("c2", "P1", 1), ("c2", "P2", 3)] + [("c3", "P3", 4)] * 2
            + [(None, "P9", 2)] * 5 + [("c0", "P1", 2)] * 2)
    df = spark.createDataFrame(rows, "customer_id string, product_id string, star_rating int")
    got = [(r["rank"], r["customer_id"], r["review_count"], r["product_count"])
           for r in reports.prolific_reviewers(df, top_n=3).collect()]
    assert got == [(1, "c1", 4, 1), (2, "c0", 2, 1), (3, "c2", 2, 2)]
    share = reports.prolific_reviewers(df, top_n=1).first()["share"]
    assert share == pytest.approx(4 / len(rows))


def test_salted_cache_join_equals_plain(spark):
    from starlens.operators.sentiment import cached_sentiment

    # One review delivered 300 times plus ordinary and id-less rows.
    rows = ([("R1", "good text", "P1")] * 300 + [("R2", "", "P2"), (None, "x", "P3")]
            + [(f"R{i}", "t", "P4") for i in range(3, 60)])
    clean = spark.createDataFrame(rows, "review_id string, review_body string, product_id string")
    latest = spark.createDataFrame([("R1", 4.5), ("R2", 1.0), ("R7", 2.0)],
                                   "review_id string, sentiment_score double")
    plain = cached_sentiment(clean, latest).collect()
    salted = cached_sentiment(clean.repartition(7), latest, rows_per_task=10).collect()
    assert sorted(map(tuple, plain), key=repr) == sorted(map(tuple, salted), key=repr)
    scores = {r["review_id"]: r["sentiment_score"] for r in salted}
    assert scores["R1"] == 4.5 and scores["R2"] == 3.0 and scores[None] == 3.0 and scores["R7"] == 2.0


def test_cached_scores_join_without_texts_and_spread_missing_ids(spark):
    from starlens.operators.sentiment import cached_sentiment

    rows = [(None if k % 4 else f"R{k}", "P", 5, "text" if k % 8 else "") for k in range(400)]
    clean = spark.createDataFrame(rows, "review_id string, product_id string, star_rating int, review_body string")
    latest = spark.createDataFrame([(f"R{k}", 1.5) for k in range(400)], "review_id string, sentiment_score double")
    scored = cached_sentiment(clean.repartition(8), latest.repartition(8), rows_per_task=50)
    scores = [r[0] for r in scored.select("sentiment_score").collect()]
    assert sorted(scores) == [1.5] * 50 + [3.0] * 350
    plan = scored.select("product_id", "sentiment_score")._jdf.queryExecution().optimizedPlan().toString()
    salted = [line for line in plan.split("\n") if "AS _salt" in line]
    assert salted and not any("review_body" in line for line in salted)
