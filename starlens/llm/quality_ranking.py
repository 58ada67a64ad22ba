"""Document quality learned from preferences, as in a Bradley-Terry model.

A document's strength is a weighted sum of features of its text: how much of it
is upper case, symbols or repeated words, and which words follow each other, so
that sense is told from the same words in disorder. The weights are fitted so
that, of a good and a poor document, the good one wins: logistic loss on the
difference of their features. Strengths only rank documents; a
quantile of the labelled ones, chosen to part good from poor best, becomes the
threshold, and scores are set so that they pass it at a fixed value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.support import sums_by_text, text_chunks

#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Preference pairs drawn from them.
PAIRS = 50_000
#: Score at which a document counts as good.
GOOD_SCORE = 0.3
#: Buckets that pairs of neighbouring words are hashed to; a power of two.
PAIR_BUCKETS = 512
#: Pairs without any bucket that are counted with each text, so that few words weigh little.
PRIOR_PAIRS = 50


@dataclass(frozen=True)
class TextFeatures:
    """``shape``: one row of measures per text. ``text`` and ``bucket``: one entry per pair of neighbouring words."""

    shape: np.ndarray
    text: np.ndarray
    bucket: np.ndarray

    def per_pair(self, weights: np.ndarray) -> np.ndarray:
        """For each text, the sum of its pairs' ``weights`` (one per bucket) over the number of its pairs."""
        texts = len(self.shape)
        total = np.bincount(self.text, weights[self.bucket], texts)
        return total / (np.bincount(self.text, minlength=texts) + PRIOR_PAIRS)

    def pair_shares(self) -> np.ndarray:
        """The share of each bucket in each text's pairs."""
        texts = len(self.shape)
        counts = np.bincount(self.text * PAIR_BUCKETS + self.bucket, minlength=texts * PAIR_BUCKETS)
        counts = counts.reshape(texts, PAIR_BUCKETS)
        return (counts / (counts.sum(1, keepdims=True) + PRIOR_PAIRS)).astype(np.float32)


def text_features(flat: np.ndarray, offsets: np.ndarray) -> TextFeatures:
    """The features of texts, from their UTF-8 bytes; all 0 for an empty text."""
    upper = (flat >= 65) & (flat <= 90)
    letter = upper | ((flat >= 97) & (flat <= 122)) | (flat >= 128)
    space = (flat == 32) | ((flat >= 9) & (flat <= 13))
    digit = (flat >= 48) & (flat <= 57)
    stop = np.isin(flat, np.frombuffer(b".,;:'\"-()?", np.uint8))
    symbol = ~(letter | space | digit | stop)

    # A word is hashed from its bytes and their places, to find immediate repeats.
    starts = ~space & np.concatenate([[True], space[:-1]])[:len(flat)]
    starts[offsets[:-1][np.diff(offsets) > 0]] |= ~space[offsets[:-1][np.diff(offsets) > 0]]
    first = np.flatnonzero(starts)
    again = np.zeros(len(flat), bool)
    alone = np.zeros(len(flat), bool)
    pair_text = pair_bucket = np.zeros(0, np.int64)
    if len(first):
        place = np.arange(len(flat)) - np.repeat(
            np.concatenate([[0], first]), np.diff(np.concatenate([[0], first, [len(flat)]])))
        code = (flat.astype(np.uint64) + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1))
        code *= np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
        words = np.add.reduceat(np.where(space, np.uint64(0), code * np.uint64(0xBF58476D1CE4E5B9)), first)
        text_of = np.searchsorted(offsets, first, side="right") - 1
        together = text_of[1:] == text_of[:-1]
        again[first[1:]] = (words[1:] == words[:-1]) & together
        # Order counts: the first word of a pair is mixed before the second is added.
        pairs = ((words[:-1] ^ words[:-1] >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) + words[1:])[together]
        pairs = (pairs ^ pairs >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        pair_text = text_of[1:][together]
        pair_bucket = (pairs >> np.uint64(40)).astype(np.int64) % PAIR_BUCKETS
        ends = np.append(first[1:], len(flat))
        held = np.add.reduceat((letter | digit).astype(np.int64), first)
        alone[first] = (held == 0) & (ends > first)

    count = lambda mask: sums_by_text(mask, offsets).astype(float)
    size, words = np.maximum(np.diff(offsets), 1), np.maximum(count(starts), 1)
    letters = np.maximum(count(letter), 1)
    shape = np.stack([
        count(upper) / letters, count(symbol) / size, count(digit) / size, count(stop) / size,
        count(again) / words, count(alone) / words, np.log1p(letters / words), np.sqrt(count(symbol) / words),
        np.sqrt(count(again) / words), np.sqrt(count(upper) / letters), np.log1p(np.diff(offsets)),
    ], 1) * (np.diff(offsets) > 0)[:, None]
    return TextFeatures(shape, pair_text, pair_bucket)


@dataclass(frozen=True)
class QualityModel:
    """Weights of a text's measures and of its word pairs, and the strength at which a document counts as good."""

    shape_weights: np.ndarray
    pair_weights: np.ndarray
    threshold: float

    def strength(self, features: TextFeatures) -> np.ndarray:
        return features.shape @ self.shape_weights + features.per_pair(self.pair_weights)

    def score(self, features: TextFeatures) -> np.ndarray:
        """0 to 1, rising with strength; ``GOOD_SCORE`` at the threshold."""
        logit = self.strength(features) - self.threshold + np.log(GOOD_SCORE / (1 - GOOD_SCORE))
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def fit(shape: np.ndarray, shares: np.ndarray, good: np.ndarray, pairs: int = PAIRS,
        penalty: float = 1e-3) -> QualityModel:
    """Fit on labelled documents; with one kind of label only, nothing can be preferred and all pass."""
    measures = shape.shape[1]
    if not len(shape) or good.all() or not good.any():
        return QualityModel(np.zeros(measures), np.zeros(PAIR_BUCKETS), -10.0)
    # All word pairs together vary as much as one measure, so that rare pairs cannot outweigh the rest.
    spread = np.concatenate([shape.std(0), np.full(PAIR_BUCKETS, np.sqrt(shares.var(0).sum()))]) + 1e-9
    scaled = np.concatenate([shape - shape.mean(0), shares - shares.mean(0)], 1) / spread
    rng = np.random.default_rng(0)
    winners, losers = rng.choice(np.flatnonzero(good), pairs), rng.choice(np.flatnonzero(~good), pairs)
    weights = np.zeros(len(spread))
    for _ in range(25):  # Newton's method on the penalized logistic loss
        gradient, curvature = penalty * weights, penalty * np.eye(len(weights))
        for start in range(0, pairs, 5000):  # a part of the pairs at a time bounds the memory
            won = scaled[winners[start:start + 5000]] - scaled[losers[start:start + 5000]]
            lose = 1 / (1 + np.exp(np.clip(won @ weights, -500, 500)))
            gradient -= won.T @ lose / pairs
            curvature += (won * (lose * (1 - lose))[:, None]).T @ won / pairs
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    weights /= spread
    strength = shape @ weights[:measures] + shares @ weights[measures:]
    # The quantile that parts good from poor best: at each, how many good ones pass and poor ones fail.
    quantiles = np.quantile(strength, np.linspace(0, 1, 1001))
    fail_good, fail_poor = (np.searchsorted(np.sort(strength[kind]), quantiles) / kind.sum() for kind in (good, ~good))
    right = fail_poor - fail_good
    best = quantiles[right >= right.max() - 1e-12]
    return QualityModel(weights[:measures], weights[measures:], float((best[0] + best[-1]) / 2))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    At most ``sample_rows`` labels are used, those with the smallest hash of
    their id, which bounds both the broadcast and what reaches the driver.
    """
    sample = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id", "quality").limit(sample_rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sample), "doc_id").select("text", "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, flat, offsets in text_chunks(batches):
            features = text_features(flat, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row.tobytes() for row in features.shape], pa.binary()),
                 pa.array([row.tobytes() for row in features.pair_shares()], pa.binary()), chunk.column(1)],
                names=["shape", "shares", "quality"])

    rows = texts.mapInArrow(measure, "shape binary, shares binary, quality int").toPandas()
    measures = text_features(np.zeros(0, np.uint8), np.zeros(1, np.int64)).shape.shape[1]
    shape = np.frombuffer(b"".join(rows["shape"]), float).reshape(-1, measures)
    shares = np.frombuffer(b"".join(rows["shares"]), np.float32).reshape(-1, PAIR_BUCKETS)
    return fit(shape, shares, rows["quality"].to_numpy() > 0)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score and predicted (1 if good) for every row of ``docs`` (doc_id, text).

    A NULL text counts as empty. Only the text decides the score, so repeated
    rows and equal texts score alike. Texts of any length are read whole; an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, flat, offsets in text_chunks(batches):
            scores = shared.value.score(text_features(flat, offsets))
            yield pa.RecordBatch.from_arrays(
                [chunk.column(1), pa.array(scores), pa.array((scores >= GOOD_SCORE).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), "doc_id")
    return texts.mapInArrow(score, docs.select("doc_id").schema.add("score", "double").add("predicted", "integer"))
