"""Document lengths of flat token files that have no index.

Such a file is nothing but token ids, each document ended by a separator id.
The files are cut into blocks; every task reads the bytes of its blocks alone
and searches them for separators in one vector operation. Documents that cross
block edges are put together by a prefix scan: how many documents begin before
a block, and where the last one before it ended, follow from two numbers per
block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.llm.support import store

#: Tokens that a task reads at a time.
BLOCK_TOKENS = 4_000_000


def token_blocks(spark: SparkSession, folder: str, token_bytes: int, block_tokens: int) -> DataFrame:
    """(file, block, first, tokens): the blocks of all files in ``folder``, from their lengths alone."""
    files = spark.read.format("binaryFile").load(folder).select(
        F.col("path").alias("file"), F.floor(F.col("length") / token_bytes).alias("held"))
    last = F.ceil(F.col("held") / block_tokens) - 1
    numbered = files.where("held > 0").select("file", "held", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    first = F.col("block") * block_tokens
    return numbered.select("file", "block", first.alias("first"),
                           F.least(F.lit(block_tokens), F.col("held") - first).alias("tokens"))


def document_lengths(spark: SparkSession, folder: str, separator: int, token_type: str = "<u2",
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the token files in ``folder``.

    Returns file, document (its place in the file, from 0), start (its first
    token) and tokens (its separator not counted). What follows the last
    separator is a document only if it has a token. Empty files have none, and
    so has a folder without tokens. ``folder`` may lie in any store that both
    Spark and Arrow read.
    """
    size = np.dtype(token_type).itemsize
    blocks = token_blocks(spark, folder, size, block_tokens)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            files, path = fs.FileSystem.from_uri(row["file"])
            with files.open_input_file(path) as data:
                read = data.read_at(row["tokens"] * size, row["first"] * size)
            separators = np.flatnonzero(np.frombuffer(read, token_type) == separator) + row["first"]
            # A last row, not closed, stands for what follows the last separator.
            ends = np.append(separators, row["first"] + row["tokens"])
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["file"]] * n), pa.array(np.full(n, row["block"], np.int64)),
                 pa.array(np.arange(n)), pa.array(np.append(-1, separators + 1), mask=np.arange(n) == 0),
                 pa.array(ends), pa.array(np.arange(n) < n - 1)],
                names=["file", "block", "nth", "start", "end", "closed"])

    # Rows of the small table of blocks stand for much reading, so they are dealt out evenly.
    pieces = store(blocks.repartition(spark.sparkContext.defaultParallelism * 4, "file", "block").mapInArrow(
        search, "file string, block long, nth long, start long, end long, closed boolean"))
    earlier = Window.partitionBy("file").orderBy("block")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    scan = pieces.where("not closed").select(
        "file", "block", F.coalesce(F.sum("nth").over(before), F.lit(0)).alias("closed_before"),
        F.coalesce(F.max("start").over(before), F.lit(0)).alias("open_since"),
        F.lead("block").over(earlier).isNull().alias("final"))
    documents = pieces.join(scan, ["file", "block"]).select(
        "file", (F.col("closed_before") + F.col("nth")).alias("document"),
        F.coalesce("start", "open_since").alias("start"), "end", "closed", "final")
    return documents.where("closed or (final and end > start)").select(
        "file", "document", "start", (F.col("end") - F.col("start")).alias("tokens"))


def corpus_positions(documents: DataFrame) -> DataFrame:
    """``document_lengths`` as one sequence over all files, in the order of their names.

    Returns position (from 0) and token_count. One row per file passes through a
    single task, to count the documents of the files before it.
    """
    held = documents.groupBy("file").agg(F.count("*").alias("held"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    return documents.join(before, "file").select(
        (F.col("before") + F.col("document")).alias("position"), F.col("tokens").alias("token_count"))
