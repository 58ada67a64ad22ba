"""Nearest vectors against brute force, with vectors that take no part."""

import math

import numpy as np
from pyspark.sql import functions as F

from starlens.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_order_and_odd_vectors(spark):
    vectors = np.random.default_rng(1).standard_normal((600, 16)).astype(np.float32)
    vectors[100:150] = vectors[7]
    rows = [(k, list(map(float, v)), "x") for k, v in enumerate(vectors)]
    odd = [(900, None, None), (920, [0.0] * 16, None), (940, [math.nan] * 16, None), (960, [None, *[1.0] * 15], None),
           (980, [math.inf] * 16, None), (1000, [1.0, 2.0], None), (None, [1.0] * 16, None), rows[3]]
    found = nearest_vectors(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 20 == 0, 10).toPandas()
    assert set(found["query_id"]) == set(range(0, 600, 20))
    exact, hits = vectors.astype(float), 0
    for query, near in found.groupby("query_id"):
        near = near.sort_values("rank")
        scores = exact @ exact[query]
        assert list(near["rank"]) == list(range(1, 11)) and query not in set(near["vec_id"])
        assert np.allclose(near["score"], scores[near["vec_id"]], atol=1e-12)
        assert list(zip(-near["score"], near["vec_id"])) == sorted(zip(-near["score"], near["vec_id"]))
        best = [k for k in np.lexsort((np.arange(600), -np.round(scores, 9))) if k != query][:10]
        hits += len(set(best) & set(near["vec_id"]))
    assert hits >= 0.9 * 10 * 30


def test_empty_table_and_few_candidates(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0], None), (2, [1.0, 1.0], None)], SCHEMA)
    assert [tuple(r) for r in nearest_vectors(two, F.col("vec_id") == 1).collect()] == [(1, 1, 2, 1.0)]
