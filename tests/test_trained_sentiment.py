"""The sentiment model learned from reviews, and an ONNX model run through Spark."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from starlens.operators.inference import OnnxSentimentLoader, model_sentiment
from starlens.operators.trained_sentiment import TrainedSentiment, train_sentiment, trained_sentiment
from starlens.plans import folder_jobs

from .conftest import data_root
from .models import onnx_word_sums

SCHEMA = "review_id string, review_body string, star_rating int"


def test_model_learns_stars_and_keeps_equal_texts_equal(spark, scratch_dir):
    # Made-up reviews: "fine" goes with five stars, "broken" with one.
    rows = [(f"R{i}", f"{'fine' if i % 2 else 'broken'} thing {i % 37}", 5 if i % 2 else 1) for i in range(400)]
    rows += [("empty", "", 4), ("null", None, 4), ("no words", "?!", 5)]
    reviews = spark.createDataFrame(rows, SCHEMA)
    model = train_sentiment(reviews)
    scored = trained_sentiment(reviews, model)
    found = {r["review_id"]: r for r in scored.collect()}
    assert len(found) == len(rows)
    assert [found[k]["sentiment_status"] for k in ("empty", "null", "no words")] == ["empty", "empty", "scored"]
    assert found["empty"]["sentiment_score"] == found["null"]["sentiment_score"] == 3.0
    assert all((r["sentiment_score"] > 3) == (r["star_rating"] == 5) for k, r in found.items() if k.startswith("R"))
    assert scored.groupBy("review_body").agg(F.count_distinct("sentiment_score").alias("n")).where("n > 1").count() == 0

    model.save(f"{scratch_dir}/sentiment")
    again = trained_sentiment(reviews, TrainedSentiment.load(f"{scratch_dir}/sentiment"))
    assert {r["review_id"]: r for r in again.collect()} == found


def test_training_reads_every_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    reviews = spark.createDataFrame([(f"R{i}", f"thing {i}", i % 5 + 1) for i in range(40)], SCHEMA)
    body = F.udf(counted, "string").asNondeterministic()
    train_sentiment(reviews.withColumn("review_body", body("review_body")))
    assert read.value == 40


def test_no_text_is_scored_by_a_model_that_saw_it(spark):
    # One text only: its model has nothing but the prior and must not know the five stars.
    reviews = spark.createDataFrame([("R", "splendid", 5)] * 50, SCHEMA)
    scores = {r["sentiment_score"] for r in trained_sentiment(reviews, train_sentiment(reviews)).collect()}
    assert len(scores) == 1 and scores.pop() == pytest.approx(3.0, abs=1e-6)


def test_trained_job_predicts_better_than_the_mean(spark):
    rows = folder_jobs.trained_model_trust_job(spark, f"{data_root()}/sf0.01")
    error, variance = rows.where("sentiment_status = 'scored'").agg(
        F.avg(F.pow(F.col("sentiment_score") - F.col("star_rating"), 2)), F.var_pop("star_rating")).first()
    assert error <= 0.9 * variance
    folder = spark.table("trained_trust_scores.sentiment_models").first()["folder"]
    assert len(TrainedSentiment.load(folder).models) == 2


def test_onnx_model_scores_whole_texts_in_windows(spark, scratch_dir):
    words = {"[PAD]": 0, "[UNK]": 1, "good": 2, "bad": 3}
    tokenizer = Tokenizer(models.WordLevel(words, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(f"{scratch_dir}/tokenizer.json")
    with open(f"{scratch_dir}/model.onnx", "wb") as f:
        f.write(onnx_word_sums([[0.0] * 5, [0.0] * 5, [-2.0, -1.0, 0.0, 1.0, 2.0], [2.0, 1.0, 0.0, -1.0, -2.0]]))
    loader = OnnxSentimentLoader(f"{scratch_dir}/model.onnx", f"{scratch_dir}/tokenizer.json", max_tokens=4)
    texts = ["good", "bad", "so so", "", None, "so so so so bad bad", "good " * 4 + "bad " * 4]
    reviews = spark.createDataFrame(list(enumerate(texts)), "review_id int, review_body string").coalesce(1)
    rows = model_sentiment(reviews, loader, status_output="status").orderBy("review_id").collect()
    score = [r["sentiment_score"] for r in rows]
    assert [r["status"] for r in rows] == ["scored"] * 3 + ["empty"] * 2 + ["scored"] * 2
    assert score[0] > 4 and score[1] < 2 and score[2:5] == [3.0] * 3
    assert score[5] < 3  # only its second window says so
    assert score[6] == pytest.approx(3.0)
