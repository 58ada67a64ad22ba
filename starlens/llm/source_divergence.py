"""How the sources of a corpus differ in their words, language by language.

Each task counts the terms of its texts in numpy. The bytes of a term of up to 8
or 16 bytes fit into one or two 64-bit words, which a radix sort puts in order, so
that equal terms lie side by side and are counted as runs. Longer terms are sorted
as bytes, apart from the others. Spark sums the counts of all tasks.

A term counts for a language if enough of its documents hold it. Each source then
has a smoothed share of each such term, in whole numbers, and two sources are as
far apart as their shares differ in sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.support import store, text_chunks

#: Shares are whole numbers of this part of one, plus one; each count is raised by so many occurrences.
SCALE_STEPS, RAISED_BY = 3, 5
#: Cells of a table of shares that are compared at once.
CELLS = 1 << 21

# A byte in lower case if it belongs to a term (ASCII letters and all of any other character), else 0.
_TERM_BYTE = np.arange(256, dtype=np.uint8)
_TERM_BYTE[65:91] += 32
_TERM_BYTE[[*range(65), *range(91, 97), *range(123, 128)]] = 0


def _find_terms(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in lower case, and where the terms in them begin and end."""
    lower = _TERM_BYTE[flat]
    held = np.concatenate([[False], lower != 0, [False]])
    begins, ends = held[1:] & ~held[:-1], held[:-1] & ~held[1:]
    # A text's first byte begins a term even if the text before ends with one.
    borders = offsets[(offsets > 0) & (offsets < len(flat))]
    borders = borders[held[borders] & held[borders + 1]]
    begins[borders] = ends[borders] = True
    return lower, np.flatnonzero(begins), np.flatnonzero(ends)


def _radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The order of rows by unsigned integer columns, the first the most significant.

    Sixteen bits at a time, which numpy sorts by radix; equal rows keep their order.
    """
    order = None
    for word in reversed(words):
        for shift in range(0, 8 * word.itemsize, 16):
            digit = (word >> np.array(shift, word.dtype)).astype(np.uint16)
            if digit.size and digit.min() == digit.max():
                continue
            place = np.argsort(digit if order is None else digit[order], kind="stable")
            order = place if order is None else order[place]
    return np.arange(len(words[0])) if order is None else order


def _count_runs(group: np.ndarray, words: list[np.ndarray], doc: np.ndarray) -> tuple:
    """(groups, words, occurrences, documents) of each distinct pair of group and packed term."""
    columns = [group.astype(np.uint32), *words]
    order = _radix_order(columns)
    columns, doc = [column[order] for column in columns], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    starts = np.flatnonzero(new)
    # Rows of a run keep the order of their documents.
    new_doc = new.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    return (columns[0][starts], [column[starts] for column in columns[1:]], np.diff(np.append(starts, len(doc))),
            np.add.reduceat(new_doc.astype(np.int64), starts) if len(starts) else starts)


def count_terms(flat: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> Iterator[tuple]:
    """Term counts of texts, whose UTF-8 bytes lie one after another, by the group of each text.

    Yields (groups, terms as binary array, occurrences, documents), one batch for
    each way of packing.
    """
    lower, starts, ends = _find_terms(flat, offsets)
    sizes, doc = ends - starts, np.searchsorted(offsets, starts, "right") - 1
    padded = np.concatenate([lower, np.zeros(16, np.uint8)])
    # The eight bytes from each place on as one integer, the first byte the least significant.
    eight = np.ndarray((len(lower) + 8,), "<u8", padded.data, strides=(1,))
    for words, chosen in ((1, sizes <= 8), (2, (sizes > 8) & (sizes <= 16))):
        at, size, owner = starts[chosen], sizes[chosen], doc[chosen]
        rest = (8 * words - size).astype(np.uint64) * np.uint64(8)
        last = eight[at + 8 * (words - 1)] & (np.uint64(2 ** 64 - 1) >> rest)
        found, packed, count, docs = _count_runs(groups[owner], [eight[at], last][2 - words:], owner)
        letters = np.stack(packed, axis=1).astype("<u8").view(f"S{8 * words}")[:, 0] if len(count) else []
        yield found, pa.array(letters, pa.binary()), count, docs
    chosen = np.flatnonzero(sizes > 16)
    text, long = lower.tobytes(), []
    for owner, start, end in zip(doc[chosen].tolist(), starts[chosen].tolist(), ends[chosen].tolist()):
        long.append((int(groups[owner]), text[start:end], owner))
    long.sort()
    runs = [(*key, [row[2] for row in rows]) for key, rows in groupby(long, lambda row: row[:2])]
    yield (np.array([run[0] for run in runs], np.int64), pa.array([run[1] for run in runs], pa.binary()),
           np.array([len(run[2]) for run in runs], np.int64), np.array([len(set(run[2])) for run in runs], np.int64))


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")],
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by language and source (``docs``: text, lang, source)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, flat, offsets in text_chunks(batches, "text", 8 << 20):
            names = pa.StructArray.from_arrays([chunk["lang"], chunk["source"]], ["lang", "source"])
            pairs = list(dict.fromkeys(zip(chunk["lang"].to_pylist(), chunk["source"].to_pylist())))
            place = {pair: k for k, pair in enumerate(pairs)}
            groups = np.array([place[row["lang"], row["source"]] for row in names.to_pylist()], np.int64)
            langs, sources = (pa.array([pair[k] for pair in pairs], pa.string()) for k in (0, 1))
            for found, terms, occurrences, documents in count_terms(flat, offsets, groups):
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(found)), sources.take(pa.array(found)), terms,
                     pa.array(occurrences, pa.int64()), pa.array(documents, pa.int64())],
                    names=["lang", "source", "term", "occurrences", "documents"])

    counted = _named(docs).mapInArrow(count, "lang string, source string, term binary, occurrences long, documents long")
    return counted.groupBy("lang", "source", "term").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 5) / (total + 5 * terms)), exact for totals up to 9 * 10^15.

    Long division, three decimal places at a time, keeps all numbers within 64 bits.
    """
    divisor = totals + RAISED_BY * terms
    whole, rest = np.divmod(counts + RAISED_BY, divisor)
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * 1000, divisor)
        whole = whole * 1000 + digits
    return whole + 1


def source_divergence(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each source.

    ``docs`` has text, lang and source, where NULL stands for an empty string. Terms
    are runs of ASCII letters, in lower case, and of any other characters beyond
    ASCII; a language keeps those in at least ``min_documents`` of its documents.
    Returns lang, source, part, item, value and rank, from 1 within source and part:

    * ``pair``: each other source of the language and the sum over all kept terms of
      the difference of the shares, the most different first;
    * ``term``: up to ``top_terms`` kept terms of which the source has a greater share
      than its language, and by how much.

    Sources without any terms count as sources with no occurrences; a language
    without kept terms has distances of 0. Repeated rows count each time, other
    columns play no part, and an empty table gives an empty result. Texts may have
    any length. The names and totals of the sources go to every task; the result
    has a row for each two sources of a language, far more than that.
    """
    by_term = term_counts(docs).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "occurrences")).alias("held"))
    kept = store(by_term.where(F.col("documents") >= min_documents).select("lang", "term", "held"))
    totals = kept.select("lang", F.inline("held")).groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = store(_named(docs).select("lang", "source").distinct().join(totals, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total")))
    languages: dict[str, list] = {}
    for row in groups.orderBy("lang", "source").toLocalIterator():
        languages.setdefault(row["lang"], []).append((row["source"], row["total"]))
    terms = {row["lang"]: row["count"] for row in kept.groupBy("lang").count().collect()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_numpy(zero_copy_only=False)
            for lang in dict.fromkeys(langs):
                names = pa.array([name for name, _ in languages[lang]], pa.string())
                total = np.array([count for _, count in languages[lang]], np.int64)
                rows, step = np.flatnonzero(langs == lang), max(1, CELLS // len(names))
                apart = np.zeros((len(names), len(names)), np.int64)
                for some in np.split(rows, range(step, len(rows), step)):
                    part = batch.take(pa.array(some))
                    held = part["held"].flatten()
                    term = np.repeat(np.arange(len(some)), pc.list_value_length(part["held"]).to_numpy())
                    source = pc.index_in(held.field("source"), value_set=names).to_numpy()
                    counts = np.zeros((len(some), len(names)), np.int64)
                    counts[term, source] = held.field("occurrences").to_numpy()
                    share = shares(counts, total, terms[lang])
                    overall = shares(counts.sum(1), total.sum(), terms[lang])
                    for k in range(len(names)):
                        apart[k] += np.abs(share - share[:, k:k + 1]).sum(0)
                    more = share - overall[:, None]
                    term, source = np.nonzero((counts > 0) & (more > 0))
                    yield found(lang, names.take(pa.array(source)), "term",
                                part["term"].take(pa.array(term)), more[term, source])
                one, other = np.nonzero(~np.eye(len(names), dtype=bool))
                yield found(lang, names.take(pa.array(one)), "pair", names.take(pa.array(other)).cast(pa.binary()),
                            apart[one, other])

    def found(lang: str, source: pa.Array, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(value)), source, pa.repeat(part, len(value)), item, pa.array(value, pa.int64())],
            names=["lang", "source", "part", "item", "value"])

    # Languages without kept terms have no differences, but their sources are listed.
    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(other, "lang").where(F.col("source") != F.col("item")).select(
        "lang", "source", F.lit("pair").alias("part"), F.col("item").cast("binary").alias("item"), F.lit(0).cast("long").alias("value"))
    values = kept.mapInArrow(compare, "lang string, source string, part string, item binary, value long").unionByName(
        pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    first = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", first).where((F.col("part") == "pair") | (F.col("rank") <= top_terms)).select(
        "lang", "source", "part", F.col("item").cast("string").alias("item"), "value", "rank")
