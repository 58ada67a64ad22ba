"""Ranking with near-equal scores."""

from starlens.operators.ranking import top_ranked


def _top(spark, rows, n):
    df = spark.createDataFrame(rows, "key string, score double")
    return [(r["rank"], r["key"]) for r in top_ranked(df, "score", "key", n).collect()]


def test_scores_within_the_tolerance_tie_across_a_rounding_edge(spark):
    rows = [("B", 4.0000000006), ("A", 4.0000000004), ("C", 3.0)]
    assert _top(spark, rows, 3) == [(1, "A"), (2, "B"), (3, "C")]


def test_a_tie_at_the_cut_goes_to_the_smaller_key(spark):
    rows = [("Z", 5.0), ("C", 4.0000000005), ("A", 4.0), ("B", 3.9)]
    assert _top(spark, rows, 2) == [(1, "Z"), (2, "A")]


def test_few_rows_and_missing_scores(spark):
    assert _top(spark, [("A", None), ("B", 1.0)], 5) == [(1, "B"), (2, "A")]
    assert _top(spark, [], 5) == []
