"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over
byte n-grams of the letters in a text tells languages with a 1 from those with
a 0, so a few wrong bits still decode to the right language. A text gets the
language whose codeword has the least loss, each bit weighted by how clearly
its classifier speaks; where the runner-up is nearly as close, the text is
flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.support import sums_by_text, text_chunks

#: N-grams are hashed to this many slots.
SLOTS = 1 << 16
#: Bits of the longest codewords; up to five languages get all distinct splits instead.
CODE_BITS = 48
#: Below this score the two closest languages are too close to call.
CLEAR_SCORE = 0.55
UNDETERMINED = "und"


def letters_only(flat: np.ndarray) -> np.ndarray:
    """UTF-8 bytes in lower case (ASCII and Latin-1 letters), ASCII non-letters as spaces."""
    table = np.full(256, 32, np.uint8)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    low = table[flat]
    capital = (flat[1:] >= 0x80) & (flat[1:] <= 0x9E) & (flat[:-1] == 0xC3)
    low[1:][capital] += 32
    return low


def gram_slots(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, the slot of the three-byte string that starts there; spaces follow each text."""
    low = letters_only(flat).astype(np.uint32)
    if not len(low):
        return low
    last = offsets[1:] - 1
    second, third = np.full_like(low, 32), np.full_like(low, 32)
    second[:-1] = low[1:]
    second[last] = 32
    third[:-1] = second[1:]
    third[last] = 32
    grams = low | second << 8 | third << 16
    return (grams * np.uint32(2654435761)) >> np.uint32(16)


def gram_counts(docs: DataFrame) -> DataFrame:
    """(text, lang) -> (lang, slot, n): how often each n-gram occurs in each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for chunk, flat, offsets in text_chunks(batches):
            langs = chunk.column(1).dictionary_encode()
            slots, of = gram_slots(flat, offsets), np.repeat(np.asarray(langs.indices), np.diff(offsets))
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                totals[lang] = totals.get(lang, 0) + np.bincount(slots[of == k], minlength=SLOTS)
        for lang, n in totals.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
                 pa.array(n[used], pa.int64())], names=["lang", "slot", "n"])

    found = docs.where("lang is not null and text is not null").select("text", "lang")
    parts = found.mapInArrow(count, "lang string, slot int, n long")
    return parts.groupBy("lang", "slot").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, their codewords (+1 and -1) and a weight per n-gram slot and bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the closest language and score (0.5 to 1, or 1 with one language) of each text."""
        slots, lengths = gram_slots(flat, offsets), np.maximum(np.diff(offsets), 1)
        n = np.sqrt(lengths) / lengths
        bits = np.stack([sums_by_text(w[slots], offsets) * n for w in self.weights], 1)
        # Logistic loss of each bit against each codeword.
        loss = np.stack([np.logaddexp(0, -bits * code).sum(1) for code in self.codes], 1)
        best = loss.argmin(1)
        if len(self.languages) == 1:
            return best, np.ones(len(best))
        two = np.partition(loss, 1, axis=1)
        return best, 1 / (1 + np.exp(-np.clip(two[:, 1] - two[:, 0], 0, 50)))


def codewords(languages: int, bits: int = CODE_BITS) -> np.ndarray:
    """One row of +1 and -1 per language; every column splits the languages in two."""
    if languages <= 5:
        splits = np.arange(1, max(2, 1 << (languages - 1)))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(0)
    columns = []
    while len(columns) < bits:
        column = np.where(rng.permutation(languages) < languages // 2, 1, -1)
        columns.append(column)
    return np.stack(columns, 1)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs`` (text, lang) that have both.

    What reaches the driver is one number per language and n-gram slot, however
    many texts there are. Without any labelled row no language is known.
    """
    counts = gram_counts(docs).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), SLOTS), 0.5)
    table[np.searchsorted(languages, counts["lang"]), counts["slot"]] += counts["n"]
    share = table / table.sum(1, keepdims=True)
    codes = codewords(len(languages)) if languages else np.zeros((0, 0))
    weights = []
    for code in codes.T:
        one, zero = share[code > 0], share[code < 0]
        weights.append(np.log(one.mean(0)) - np.log(zero.mean(0)) if len(one) and len(zero)
                       else np.zeros(SLOTS))
    return LanguageModel(languages, codes, np.array(weights, np.float32).reshape(-1, SLOTS))


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs``, with lang_pred, score and ambiguous for its column text.

    A text that is NULL or has no letter gets ``und`` and score 0, and so does
    every text if the model knows no language. ``keep`` must not hold columns
    of the new names.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    width = len(keep)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for chunk, flat, offsets in text_chunks(batches, "_text"):
            known = np.asarray(chunk.column(width + 1)) & bool(model.languages)
            best, score = np.full(len(known), -1), np.zeros(len(known))
            if known.any():
                best, score = model.predict(flat, offsets)
            best, score = np.where(known, best, -1), np.where(known, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns[:width], pa.array(names[best], pa.string()), pa.array(score),
                 pa.array(known & (score < CLEAR_SCORE))],
                names=[*keep, "lang_pred", "score", "ambiguous"])

    text = F.coalesce(F.col("text"), F.lit(""))
    given = docs.select(*[F.col(f"`{c}`") for c in keep], text.alias("_text"),
                        text.rlike(r"\p{L}").alias("_letters"))
    kept = docs.select(*[F.col(f"`{c}`") for c in keep]).schema
    schema = kept.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return given.mapInArrow(predict, schema)


def documents_in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose language cannot be told because they have no letters."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return identify_language(rows, model, ["row"]).where(F.col("lang_pred") != UNDETERMINED).select("row.*")
