"""Batch inference bookkeeping, plan shape, and properties over generated reviews."""

import os
import sys
import tempfile
from dataclasses import dataclass

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from starlens.operators.quality import clean_reviews
from starlens.operators.scoring import TrustTables
from starlens.operators.sentiment import lexicon_sentiment
from starlens.operators.standardize import standardize_reviews
from starlens.plans import trust_job
from starlens.operators.inference import model_sentiment
from starlens.schema import RAW_REVIEW_SCHEMA, REVIEW_COLUMNS
from starlens.sources.reviews import read_review_rows, read_sentiment_terms

from .conftest import data_root

# The counting model below must reach the Python workers without this module installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class CountingModel:
    """A made-up model that records each load and each scored text in a log folder."""

    log_dir: str

    def cache_key(self):
        return ("counting", self.log_dir)

    def __call__(self):
        pid = os.getpid()
        with open(os.path.join(self.log_dir, f"load-{pid}-{id(self)}"), "w"):
            pass
        log = os.path.join(self.log_dir, f"eval-{pid}")

        def predict(texts):
            with open(log, "a") as f:
                f.write("x\n" * len(texts))
            return [[0.0, 0.0, 1.0, 0.0, 0.0] for _ in texts]

        return predict


def test_model_loads_once_per_worker_and_scores_each_text_once(spark):
    d = f"{data_root()}/sf0.001"
    log_dir = tempfile.mkdtemp(prefix="model-log-")
    model = CountingModel(log_dir)
    config = trust_job.TrustJobConfig(namespace="inference_test")
    result = trust_job.run_trust_job(read_review_rows(spark, d),
                                     lambda clean: model_sentiment(clean, model, batch_size=7),
                                     config)
    result.master.count()
    result.table_counts().collect()
    for report in result.reports.values():
        report.collect()
    texts = result.tables["review_master"].where(
        F.col("review_body").isNotNull() & (F.col("review_body") != "")).count()
    files = os.listdir(log_dir)
    loads = [f for f in files if f.startswith("load-")]
    evals = [f for f in files if f.startswith("eval-")]
    pids = {f.split("-")[1] for f in loads}
    assert len(loads) == len(pids)
    scored = sum(sum(1 for _ in open(os.path.join(log_dir, f))) for f in evals)
    assert scored == texts


def test_word_list_job_runs_no_python(spark):
    d = f"{data_root()}/sf0.001"
    clean = clean_reviews(standardize_reviews(read_review_rows(spark, d)))
    master = TrustTables(lexicon_sentiment(clean, read_sentiment_terms(spark, d))).master_scores()
    plan = master._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


VALUES = {
    "marketplace": ["US", "US", "US", "us", " US", None, "UK"],
    "product_id": ["PA", "PB", "PC", " PA", None],
    "product_parent": ["1", "2", None],
    "product_category": ["Books", " books", None, "   "],
    "star_rating": ["1", "3", "5", "0", "7", "4.7", "n/a", None, " 2 "],
    "helpful_votes": ["0", "1", "3", "200", "x", None, "-3"],
    "total_votes": ["0", "2", "9", "1e3", None, "12.0"],
    "review_body": ["good", "bad bad", "great but poor", "", None, "   "],
    "review_date": ["2015-01-02", "2011-02-30", None, "2016-3-1", "2004-12-31"],
}


@st.composite
def raw_rows(draw):
    n = draw(st.integers(min_value=1, max_value=40))
    rows = []
    for _ in range(n):
        r = dict.fromkeys(REVIEW_COLUMNS)
        for c, choices in VALUES.items():
            r[c] = draw(st.sampled_from(choices))
        rows.append(tuple(r[c] for c in REVIEW_COLUMNS))
    return rows


TERMS = [(1, "good", 1, "en"), (2, "great", 1, "en"), (3, "bad", -1, "en"), (4, "poor", -1, "en")]


@settings(max_examples=6, deadline=None)
@given(raw_rows())
def test_properties_over_generated_reviews(spark, rows):
    raw = spark.createDataFrame(rows, RAW_REVIEW_SCHEMA)
    terms = spark.createDataFrame(TERMS, "term_id bigint, term string, polarity int, lang string")

    def run(df, rows_per_task):
        std = standardize_reviews(df)
        clean = clean_reviews(std)
        t = TrustTables(lexicon_sentiment(clean, terms))
        master = t.master_scores(rows_per_task=rows_per_task)
        return std.count(), clean.count(), sorted(map(tuple, master.collect()), key=repr)

    n_std, n_clean, master = run(raw.coalesce(1), 2_000_000)
    assert len(rows) >= n_std >= n_clean == len(master)
    for m in master:
        assert 1.0 <= m[4] <= 5.0 and 1.0 <= m[6] <= 5.0
        assert (m[7] is None) == (m[1] is None)
    again = run(raw.repartition(7), 2)
    assert again[:2] == (n_std, n_clean)
    for a, b in zip(master, again[2]):
        assert a[:4] == b[:4]
        assert all(abs(x - y) < 1e-9 for x, y in zip(a[4:7], b[4:7]))


def test_status_column_does_not_rescore(spark):
    log_dir = tempfile.mkdtemp(prefix="model-log-")
    texts = ["good", "bad", "", None, "fine", "good"]
    clean = spark.createDataFrame([(f"R{i}", t) for i, t in enumerate(texts)],
                                  "review_id string, review_body string")
    out = model_sentiment(clean, CountingModel(log_dir), batch_size=2,
                          status_output="status").collect()
    assert [r["status"] for r in out] == ["scored", "scored", "empty", "empty", "scored", "scored"]
    evals = [f for f in os.listdir(log_dir) if f.startswith("eval-")]
    assert sum(sum(1 for _ in open(os.path.join(log_dir, f))) for f in evals) == 4
