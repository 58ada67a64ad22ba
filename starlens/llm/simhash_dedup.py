"""Near duplicates by SimHash fingerprints and the general pigeonhole principle.

A fingerprint has 64 bits; texts that share most of their shingles differ in
few of them. Bits that go together are grouped into the same part of the
fingerprint. Every part gets a threshold of its own, such that two fingerprints
within the distance must agree, in some part, up to its threshold; a dynamic
program picks the thresholds with the fewest expected candidates. Fingerprints
are probed part by part and candidates verified.

Near copies can be so many that a part's value is shared by thousands of
fingerprints. Comparing them all would take the square of their number, so
fingerprints of crowded values are linked another way: each is written out with
every single bit flipped, and those that meet at the same pattern are within two
bits of each other. No link is lost, and the work stays in proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm.components import connected_components
from starlens.llm.support import repeat_rows, row_identity, store, text_chunks

BITS = 64
#: Fingerprints with the same value of a part that are compared pair by pair.
CROWD = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without any word."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[k:] for k in range(words_per_shingle)]))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.dtype("<u8"))
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((counts @ _BYTE_BITS).ravel() * 2 > len(hashes), bitorder="little")
                          .tobytes(), "little", signed=True)


def _fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, flat, offsets in text_chunks(batches):
            data = flat.tobytes()
            prints = [fingerprint(data[a:b], words_per_shingle) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*chunk.columns[1:], pa.array(prints, pa.int64())],
                                             names=[*chunk.schema.names[1:], "print"])

    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), "doc_id", *row_identity())
    return rows.mapInArrow(compute, T.StructType([*rows.schema.fields[1:], T.StructField("print", T.LongType())]))


def bit_moments(prints: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Over all fingerprints: the share of each bit that is set, and the bits' correlations."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            values = np.ascontiguousarray(np.asarray(batch.column(0), np.int64))
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = np.hstack([bits, np.ones((len(bits), 1))]).astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                         names=["cell", "n"])

    cells = prints.select("print").mapInArrow(multiply, "cell long, n double").groupBy("cell").agg(F.sum("n"))
    total = np.zeros((BITS + 1) ** 2)
    for cell, n in cells.collect():
        total[cell] = n
    total = total.reshape(BITS + 1, BITS + 1) / max(total[-1], 1)
    share = total[-1, :BITS]
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    return share, (total[:BITS, :BITS] - np.outer(share, share)) / np.outer(spread, spread)


def correlated_parts(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of similar size; each next bit is the one closest to its group."""
    left, groups = set(range(BITS)), []
    closeness = np.abs(correlation)
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [min(left, key=lambda b: (-closeness[b, sorted(left)].sum(), b))]
        left -= set(group)
        while len(group) < size:
            best = min(left, key=lambda b: (-closeness[b, group].sum(), b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def thresholds(share: np.ndarray, parts: list[list[int]], distance: int) -> list[int]:
    """A threshold for each part with the fewest expected candidates; -1 leaves a part out.

    Fingerprints within ``distance`` agree in at least one part up to its
    threshold if the thresholds add up to distance - parts + 1.
    """

    def agreeing(part: list[int], most: int) -> float:
        chances = np.array([1.0])
        for differ in 2 * share[part] * (1 - share[part]):
            chances = np.convolve(chances, [1 - differ, differ])
        return float(chances[:most + 1].sum())

    best = {0: (0.0, [])}
    for part in parts:
        longer = {}
        for total, (cost, chosen) in best.items():
            for most in range(-1, distance + 1):
                option = (cost + agreeing(part, most), [*chosen, most])
                longer[total + most] = min(longer.get(total + most, option), option)
        best = longer
    return best[distance - len(parts) + 1][1]


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def links_within(prints: DataFrame, distance: int) -> DataFrame:
    """(a, b): links that join exactly the distinct fingerprints within ``distance`` bits (1 or 2).

    Every pair within the distance is connected, directly or through others
    that are within it of each other.
    """
    if distance not in (1, 2):
        raise ValueError("the distance must be 1 or 2 bits")
    share, correlation = bit_moments(prints)
    parts = correlated_parts(correlation, distance + 1)
    kept, probed = [], []
    allowed = thresholds(share, parts, distance)
    for k, (part, most) in enumerate(zip(parts, allowed)):
        if most >= 0:
            value = F.col("print").bitwiseAND(F.lit(_mask(part)))
            kept.append(F.struct(F.lit(k).alias("part"), value.alias("value")))
            probed += [F.struct(F.lit(k).alias("part"), value.bitwiseXOR(F.lit(_mask(flips))).alias("value"))
                       for n in range(most + 1) for flips in combinations(part, n)]
    index = prints.select("print", F.explode(F.array(*kept)).alias("key")).select("print", "key.*")
    probes = prints.select("print", F.explode(F.array(*probed)).alias("key")).select("print", "key.*")
    # A value held once can only be found from other values, which thresholds above 0 allow.
    alone = 0 if max(allowed) > 0 else 1
    held = store(index.groupBy("part", "value").agg(F.count("*").alias("n")).where(F.col("n") > alone))

    sparse = held.where(F.col("n") <= CROWD).select("part", "value")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = (index.join(sparse, ["part", "value"]).withColumnRenamed("print", "a")
             .join(probes.withColumnRenamed("print", "b"), ["part", "value"])
             .where((F.col("a") < F.col("b")) & (apart <= distance)).select("a", "b"))

    crowded = held.where(F.col("n") > CROWD).select("part", "value")
    crowd = probes.join(crowded, ["part", "value"]).select("print").distinct()
    flips = F.array(F.lit(0), *[F.lit(_mask([b])) for b in range(BITS)])
    met = crowd.select("print", F.explode(flips).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("pattern"))
    centre = F.min("print") if distance == 2 else F.max(F.when(F.col("print") == F.col("pattern"), F.col("print")))
    meeting = met.groupBy("pattern").agg(centre.alias("a"), F.collect_list("print").alias("others"))
    stars = meeting.where(F.size("others") > 1).select("a", F.explode("others").alias("b")).where("a <> b")
    return pairs.union(stars).distinct()


def _grouped_rows(docs: DataFrame, words_per_shingle: int, distance: int) -> DataFrame:
    rows = store(_fingerprints(docs, words_per_shingle))
    prints = store(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(links_within(prints, distance))
    found = prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    smallest = found.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(found.join(smallest, "root").select("print", "root", "component_id"), "print")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, distance: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for every row of ``docs``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest doc_id that a row reaches over links. Words
    are separated by white space, with ASCII letters in lower case. Texts with
    no word (NULL and empty ones too) have fingerprint 0 and are linked like any
    other. component_id is NULL only where no reached row has an id.
    """
    rows = _grouped_rows(docs, words_per_shingle, distance)
    return rows.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest doc_id.

    Groups are told apart by their fingerprints, so documents that only share
    an id, or have none, all stay.
    """
    rows = _grouped_rows(docs, words_per_shingle, distance)
    chosen = rows.groupBy("root").agg(
        F.min_by(F.struct("_row_id", "_row_text"), F.struct(F.col("doc_id").isNull(), "doc_id", "_row_text"))
        .alias("row"))
    return repeat_rows(docs, chosen.select("row.*", F.lit(1).alias("copies")))
