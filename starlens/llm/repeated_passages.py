"""Passages that repeat across a corpus, found by prefix-free parsing.

A rolling hash over a few bytes marks triggers: the place with the smallest
hash within reach ends a phrase. Where triggers lie depends only on the text
around them, so a passage that occurs twice is parsed alike both times. All
windows of the wanted length that share their first trigger start within one
phrase and hold the same string around it, so they need not be compared one by
one:

* If that string occurs once, none of these windows is repeated.
* If the whole stretch under the windows occurs again, all of them are.
* Only where stretches begin alike and then differ, at the edges of repeats,
  are single windows compared, for one text of each different stretch.

Suffix arrays of dictionary and parse would put these stretches in corpus
order; to know which are equal, their order does not matter, so they are
grouped by hashes instead. No group is ever gathered in one place: counts are
summed within tasks first, and each text learns from joins which of its
stretches repeat. Whole texts cross shuffles compressed.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm.support import store, text_chunks

#: Bytes that a trigger's hash covers.
TRIGGER_BYTES = 8
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class RangeHashes:
    """Hashes of byte ranges of a buffer (8 bytes or more), equal for equal strings wherever they lie.

    Codes come from eight bytes at a time and a secret ``key`` that is new for each
    run, so that nobody can prepare different texts with equal hashes.
    """

    def __init__(self, flat: np.ndarray, key: int):
        padded = np.zeros(len(flat) + 8, np.uint8)
        padded[:-8] = flat
        codes = np.ndarray((len(flat),), "<u8", padded.data, strides=(1,)) ^ np.uint64(key)
        for mixer, shift in zip(_MIXERS, (31, 29)):
            codes = (codes ^ codes >> np.uint64(shift)) * mixer
        codes ^= codes >> np.uint64(32)
        # The sum of codes times powers up to a place, modulo 2**64.
        codes *= _powers(_BASE, len(flat))[:len(flat)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
        self.inverse = _powers(pow(_BASE, -1, 1 << 64), len(flat))

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        found = (self.sums[stop - 7] - self.sums[start]) * self.inverse[start]
        return found ^ found >> np.uint64(32)


@dataclass
class Stretches:
    """Windows of a chunk of texts, grouped by their first trigger.

    ``low`` to ``high`` are the windows' first bytes; ``near`` is the hash of a
    string around the trigger that all of them hold, ``whole`` that of all
    their bytes.
    """

    text: np.ndarray
    low: np.ndarray
    high: np.ndarray
    near: np.ndarray
    whole: np.ndarray


def _smallest_ahead(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each value and the ``reach`` - 1 after it."""
    blocks = np.full(-(-len(values) // reach) * reach + reach, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, reach)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_end[:len(values)], from_start[reach - 1:reach - 1 + len(values)])


def parse(flat: np.ndarray, offsets: np.ndarray, length: int, hashes: RangeHashes) -> Stretches:
    """All windows of ``length`` bytes in the texts of a chunk, as stretches.

    A window's trigger lies in its first half. Its stretch also depends on the
    quarter that holds the trigger, so that the string they share is long.
    """
    reach, part = length // 2, length // 4
    ends = np.maximum(offsets[1:] - length, offsets[:-1] - 1)
    counts = ends - offsets[:-1] + 1
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - offsets[:-1], counts)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    place = np.arange(len(flat) - TRIGGER_BYTES + 1)
    # Of equal hashes the last place counts, which the low bits see to.
    order = (hashes(place, place + TRIGGER_BYTES) & np.uint64(0xFFFFFFFFF0000000)) | (
        np.uint64((1 << 28) - 1) - (place.astype(np.uint64) & np.uint64((1 << 28) - 1)))
    smallest = _smallest_ahead(order, reach)[start]
    ahead = (np.uint64((1 << 28) - 1) - (smallest & np.uint64((1 << 28) - 1))).astype(np.int64)
    trigger = start + ((ahead - start) & ((1 << 28) - 1))
    quarter = (trigger - start) // part
    text = np.repeat(np.arange(len(counts)), counts)
    new = np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (quarter[1:] != quarter[:-1])
                          | (text[1:] != text[:-1])])
    first = np.flatnonzero(new)
    low, high = start[first], start[np.append(first[1:], len(start)) - 1]
    shared = trigger[first] - quarter[first] * part
    size = (high - low).astype(np.uint64) << np.uint64(32) | (trigger[first] - low).astype(np.uint64)
    return Stretches(text[first], low, high, hashes(shared, shared + length - part + 1),
                     hashes(low, high + length) ^ size * np.uint64(_BASE))


def _counted(row: np.ndarray, *keys: np.ndarray, weight: np.ndarray | None = None) -> list[pa.Array]:
    """Equal (row, keys) as one, with their number or summed weight, as Arrow columns."""
    order = np.lexsort((*keys, row))
    row, keys = row[order], [key[order] for key in keys]
    new = np.ones(len(row), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in (row, *keys)], axis=0)
    at = np.flatnonzero(new)
    weight = np.ones(len(row), np.int64) if weight is None else weight[order]
    total = np.add.reduceat(weight, at) if len(at) else weight
    return [pa.array(row[at]), *[pa.array(key[at].view(np.int64)) for key in keys], pa.array(total)]


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, ...) with the text's bytes compressed, and their number."""
    codec = pa.Codec("zstd")
    for chunk, flat, offsets in text_chunks(batches):
        data = memoryview(np.ascontiguousarray(flat))
        packed = [codec.compress(data[a:b], asbytes=True) for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), pa.array(np.diff(offsets)), *chunk.columns[1:]],
                                         names=["text", "n_bytes", *chunk.schema.names[1:]])


def _plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Undoes ``_compressed`` for batches whose first two columns are text and n_bytes."""
    codec = pa.Codec("zstd")
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = [codec.decompress(text.as_buffer(), size.as_py(), asbytes=True)
                     for text, size in zip(part.column(0), part.column(1))]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.large_binary()), *part.columns[1:]],
                                             names=part.schema.names)


def _rows_of(chunk: pa.RecordBatch) -> np.ndarray:
    return np.asarray(chunk.column(chunk.schema.get_field_index("row")), np.int64)


def _lists(chunk: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of an array column and the text that each belongs to."""
    lists = chunk.column(chunk.schema.get_field_index(column))
    sizes = np.asarray(lists.value_lengths().fill_null(0), np.int64)
    return np.asarray(lists.flatten(), np.int64).view(np.uint64), np.repeat(np.arange(len(sizes)), sizes)


def _listed(text: np.ndarray, values: np.ndarray, chunk: pa.RecordBatch, column: str) -> np.ndarray:
    """Whether each value is in the array of its own text."""
    known, of = _lists(chunk, column)
    mix = np.uint64(_BASE)
    return np.isin(values + text.astype(np.uint64) * mix, known + of.astype(np.uint64) * mix)


def _window_hashes(stretches: Stretches, chosen: np.ndarray, length: int, hashes: RangeHashes):
    """Text, first byte and hash of every window of the chosen stretches, and its stretch."""
    low, size = stretches.low[chosen], (stretches.high - stretches.low + 1)[chosen]
    of = np.repeat(np.flatnonzero(chosen), size)
    start = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)
    return stretches.text[of], start, hashes(start, start + length), of


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every byte of ``docs`` (doc_id, text) that lies in a string which occurs again.

    Texts are taken as UTF-8 bytes, NULL as empty. A byte is repeated if a
    string of ``length`` bytes over it also starts anywhere else, in the same
    text or another; strings do not cross texts. Returns one row per row of
    ``docs``: doc_id, n_bytes, spans (start and end of the maximal repeated
    runs) and kept (the other bytes, joined). Rows that repeat, whatever their
    id, are repeats of each other.
    """
    key = secrets.randbits(64)
    text = F.coalesce("text", F.lit(""))
    plain = docs.select(text.alias("text"), "doc_id", F.xxhash64("doc_id", text).alias("row"))
    rows = plain.mapInArrow(_compressed, T.StructType([
        T.StructField("text", T.BinaryType()), T.StructField("n_bytes", T.LongType()), *plain.schema.fields[1:]]))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, flat, offsets in text_chunks(batches, max_bytes=CHUNK_BYTES):
            found = parse(flat, offsets, length, RangeHashes(flat, key))
            yield pa.RecordBatch.from_arrays(_counted(_rows_of(chunk)[found.text], found.near, found.whole),
                                             names=["row", "near", "whole", "n"])

    parsed = plain.select("text", "row").mapInArrow(stretches, "row long, near long, whole long, n long")
    again = parsed.groupBy("near").agg(F.sum("n").alias("times")).where("times > 1").select("near")
    alike = store(parsed.join(again, "near"))
    different = alike.groupBy("near", "whole").agg(F.sum("n").alias("times"), F.min("row").alias("sample"))
    different = store(different)
    edges = different.groupBy("near").agg(F.count("*").alias("ways")).where("ways > 1").select("near")

    whole = (alike.join(different.where("times > 1").select("near", "whole"), ["near", "whole"])
             .groupBy("row").agg(F.collect_set("whole").alias("repeated")))
    compared = different.join(edges, "near").groupBy(F.col("sample").alias("row")).agg(
        F.collect_set(F.when(F.col("times") == 1, F.col("whole"))).alias("open"),
        F.collect_set(F.when(F.col("times") > 1, F.col("whole"))).alias("settled"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, flat, offsets in text_chunks(_plain(batches), max_bytes=CHUNK_BYTES):
            hashes = RangeHashes(flat, key)
            found = parse(flat, offsets, length, hashes)
            open_, settled = (_listed(found.text, found.whole, chunk, name) for name in ("open", "settled"))
            of_text, _, window, of = _window_hashes(found, open_ | settled, length, hashes)
            yield pa.RecordBatch.from_arrays(
                _counted(_rows_of(chunk)[of_text], window, weight=np.where(settled[of], 2, 1)),
                names=["row", "window", "n"])

    single = store(rows.join(compared, "row").select("text", "n_bytes", "row", "open", "settled").mapInArrow(
        windows, "row long, window long, n long"))
    common = single.groupBy("window").agg(F.sum("n").alias("times")).where("times > 1").select("window")
    edge = single.select("row", "window").join(common, "window").groupBy("row").agg(
        F.collect_set("window").alias("windows"))
    known = whole.join(edge, "row", "full").join(compared.select("row", "open"), "row", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, flat, offsets in text_chunks(_plain(batches), max_bytes=CHUNK_BYTES):
            change = np.zeros(len(flat) + 1, np.int32)
            if len(_lists(chunk, "repeated")[0]) or len(_lists(chunk, "windows")[0]):
                hashes = RangeHashes(flat, key)
                found = parse(flat, offsets, length, hashes)
                hit = _listed(found.text, found.whole, chunk, "repeated")
                np.add.at(change, found.low[hit], 1)
                np.add.at(change, found.high[hit] + length, -1)
                open_ = _listed(found.text, found.whole, chunk, "open") & ~hit
                of_text, start, window, _ = _window_hashes(found, open_, length, hashes)
                start = start[_listed(of_text, window, chunk, "windows")]
                np.add.at(change, start, 1)
                np.add.at(change, start + length, -1)
            gone = np.cumsum(change)[:-1] > 0
            spans, kept = [], []
            for a, b in zip(offsets, offsets[1:]):
                own = gone[a:b]
                turns = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]]))) if own.any() else ()
                spans.append([{"start": int(s), "end": int(e)} for s, e in zip(turns[::2], turns[1::2])])
                kept.append(flat[a:b][~own].tobytes())
            yield pa.RecordBatch.from_arrays(
                [chunk.column(2), pa.array(np.diff(offsets)),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "n_bytes long, spans array<struct<start:long,end:long>>, kept binary").fields])
    return rows.join(known, "row", "left").select(
        "text", "n_bytes", "doc_id", "repeated", "windows", "open").mapInArrow(
        remove, schema)
