"""Scoring with a network that comes as a table, in batches of texts of like length."""

import random
from base64 import b64decode

import numpy as np
import onnxruntime
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlens.operators.inference import length_batches
from starlens.plans import folder_jobs
from starlens.sources.reviews import read_sentiment_network

from .conftest import data_root


def test_length_batches_pad_less_and_miss_nothing():
    rng = random.Random(2)
    lengths = [rng.choice([3, 5, 8, 500]) for _ in range(300)]
    batches = length_batches(lengths, 1000)
    assert sorted(place for batch in batches for place in batch) == list(range(300))
    padded = [max(lengths[p] for p in batch) * len(batch) for batch in batches]
    assert max(padded) <= 1000
    in_order = sum(max(lengths[k:k + 50]) * 50 for k in range(0, 300, 50))
    assert sum(padded) < 0.5 * in_order
    assert length_batches([7], 3) == [[0]] and length_batches([], 3) == []


def test_supplied_network_scores_each_text_by_itself(spark):
    d = f"{data_root()}/odd"
    scored = folder_jobs.network_sentiment_scoring(spark, d)
    counts = {r["status"]: r["count"] for r in scored.groupBy("status").count().collect()}
    assert {r["status"]: r["review_count"] for r in spark.table("network_scoring.network_scoring_counts").collect()} == counts
    assert set(counts) == {"scored", "empty"}

    # The same network, one text at a time without padding.
    files = {r["file_name"]: b64decode(r["content_base64"]) for r in read_sentiment_network(spark, d).collect()}
    session = onnxruntime.InferenceSession(files["model.onnx"])
    tokenizer = Tokenizer.from_str(files["tokenizer.json"].decode())
    texts = {r["review_id"]: r["sentiment_text"] for r in folder_jobs.sentiment_input(spark, d)
             .where("review_id is not null").dropDuplicates(["review_id"]).limit(60).collect()}
    single = scored.where(F.col("review_id").isin(list(texts))).groupBy("review_id").agg(F.collect_list("sentiment_score"))
    for review_id, scores in single.collect():
        text, want = texts[review_id], 3.0
        if text:
            ids = np.array([tokenizer.encode(text).ids[:512]], np.int64)
            logits = session.run(None, {"input_ids": ids, "attention_mask": np.ones_like(ids)})[0][0].astype(float)
            share = np.exp(logits - logits.max())
            want = float(share @ np.arange(1, 6) / share.sum())
        assert any(abs(score - want) < 1e-4 for score in scores), (review_id, scores, want)
