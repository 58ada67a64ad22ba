"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, served over and
over. A document's virtual finish time is the number of words its source has
served up to its end, divided by the source's target: all sources reach their
targets at time 1. The mix is the order by finish time, cut where its words
reach the total budget, so every stretch of it holds the sources in their
target proportions.

Running totals over a source or over the whole mix never pass through one
task: the order is cut into blocks of similar size, the blocks' sums are added
up, and each block is ordered by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.support import WORD, row_identity, store

#: Rows of one block of the shuffled order, about.
ROWS_PER_BLOCK = 20_000


def source_targets(sources: DataFrame, weights: Sequence[float], budget: float,
                   most_repeats: int) -> DataFrame:
    """(source, source_size) -> also target, the words that the mix shall take of each source.

    The budget is shared by weight; weights repeat over the sources in code
    point order, NULL last. A source whose share is more than ``most_repeats``
    times its size gets just that, and the excess is shared anew. All sources
    below that limit then have the same target per weight, the level; it is
    found from running sums over the sources, sorted by the level at which each
    reaches its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = sources.select("source", "source_size", weight.alias("weight"),
                            (F.col("source_size") * float(most_repeats)).alias("limit"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    spent = F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
    sharing = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.lit(float(budget)) - F.coalesce(spent, F.lit(0.0))) / sharing)
    fitting = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    shared = F.max(fitting).over(Window.partitionBy(F.lit(0)))
    return levels.withColumn("shared", shared).select(
        "source", "source_size",
        F.least("limit", F.coalesce(F.col("shared") * F.col("weight"), F.col("limit"))).alias("target"))


def _mixed_rows(docs: DataFrame, weights, budget_share, most_repeats, seed, rows_per_block) -> DataFrame:
    rows = store(docs.select(
        "doc_id", "source", *row_identity(),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row_number"),
    ).withColumn("shuffled", F.xxhash64(F.lit(seed), "_row_id", "_row_text")))
    total = rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("words")).first()
    budget = total["words"] * budget_share
    bits = max(1, (total["rows"] // rows_per_block).bit_length())
    rows = rows.withColumn("block", F.shiftrightunsigned("shuffled", 64 - bits))

    blocks = store(rows.groupBy("source", "block").agg(F.sum("size").alias("held")))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("held").alias("source_size")),
                             weights, budget, most_repeats)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(F.col("source").alias("of"), F.col("block").alias("at"),
                           F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("block_start"))
    places = starts.join(targets, F.expr("source <=> of")).drop("source")
    within = Window.partitionBy("source", "block").orderBy("shuffled", "row_number")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = store(rows.withColumn("running", running)
                   .join(places, F.expr("source <=> of and block = at")).select(
        "doc_id", "_row_id", "_row_text", "size", "source_size", "target",
        (F.col("block_start") + F.col("running")).alias("served")))

    # All sources reach their targets at time 1, where the words of the mix reach the total budget. Of a
    # document that is being served then, the mix takes all or nothing, whichever leaves its source nearer.
    def middle(nth):  # each pass over a source serves all of it once more
        return F.col("served") - F.col("size") / 2 + nth * F.col("source_size")

    passes = F.sequence(F.lit(0), F.lit(most_repeats - 1))
    in_time = F.filter(passes, lambda nth: middle(nth) <= F.nullif("target", F.lit(0.0)))
    finish = F.transform(in_time, lambda nth: (F.col("served") + nth * F.col("source_size")) / F.col("target"))
    return queued.withColumn("finish_times", finish).withColumn("copies", F.size("finish_times").cast("long"))


def mix_sources(docs: DataFrame, weights: Sequence[float], budget_share: float = 1.5,
                most_repeats: int = 2, seed: int = 7, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    ``budget_share`` is the size of the mix as a share of all words and must not
    exceed ``most_repeats``. Returns one row per row of ``docs``: doc_id, size
    (words), source_size, target (words, of its source), copies, taken (copies
    times size) and finish_times, the place of each copy in the mix, which runs
    from 0 to about 1. Documents are taken whole, so a source's taken words
    differ from its target by at most half a document. NULL is a source of
    its own. A NULL or empty text has no words and counts with the document
    served before it. The same rows give the same mix again; equal rows that
    repeat an id are told apart by their order in the table.
    """
    rows = _mixed_rows(docs, weights, budget_share, most_repeats, seed, rows_per_block)
    return rows.select("doc_id", "size", "source_size", "target", "copies",
                       (F.col("copies") * F.col("size")).alias("taken"), "finish_times")


def mixed_documents(docs: DataFrame, weights: Sequence[float], budget_share: float = 1.5,
                    most_repeats: int = 2, seed: int = 7, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The documents of the mix in its order: whole rows of ``docs``, repeated where the mix repeats them.

    Rows are sorted over all partitions by finish time. Of rows that share id
    and text, one stands for all.
    """
    key = ["_row_id", "_row_text"]
    times = _mixed_rows(docs, weights, budget_share, most_repeats, seed, rows_per_block).select(
        *key, F.explode("finish_times").alias("finish_time"))
    first = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), *row_identity()).withColumn(
        "_nth", first).where("_nth = 1")
    return texts.join(times, key).orderBy("finish_time", *key).select("_row.*")
