"""Helpers that the corpus operators share: stored intermediates, row identity, text buffers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.lineage import checkpoint_dir

#: Words are maximal runs of anything but space, tab and the line breaks next to it.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """A new folder in the session's shared checkpoint folder.

    Executors on any machine can read what is stored there. Only a session
    without such a setting (a local one) gets a temporary folder of its own.
    """
    folder = checkpoint_dir(spark)
    if folder is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starlens-"))
        folder = checkpoint_dir(spark)
    return f"{folder}/corpus-{uuid.uuid4().hex}"


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The lineage ends there, so a lost executor costs no recomputation of what
    came before, and values such as row numbers stay as they were written.
    """
    folder = shared_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def discard(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller got from ``shared_folder`` and wrote itself, once nothing reads it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def row_identity(id_column: str = "doc_id", text_column: str = "text") -> list:
    """Two columns that tell rows apart by content: the id and a hash of the text.

    They need no row numbers, which change when a table is read again. Rows
    equal in both are copies of one row.
    """
    return [
        F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("_row_id"),
        F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("_row_text"),
    ]


def repeat_rows(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """The rows of ``docs`` named in ``copies``, each repeated ``copies`` times.

    ``copies`` holds (_row_id, _row_text, copies), one row per identity. Of
    several equal rows of ``docs`` one is used, so counts hold for repeats too.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                         *row_identity())
    key = ["_row_id", "_row_text"]
    first = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    chosen = packed.join(copies.where("copies > 0"), key).withColumn("_nth", first).where("_nth = 1")
    return chosen.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
                         ).select("_row.*")


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of Arrow batches with the UTF-8 bytes of a text column and its offsets.

    A slice holds at most ``max_bytes`` of text (or one longer text), which
    bounds the memory of whatever is computed from its bytes.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        if not pa.types.is_large_binary(texts.type):
            texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield (batch.slice(start, stop - start), flat[ends[start]:ends[stop]],
                   ends[start:stop + 1] - ends[start])
            start = stop


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the per-byte ``values`` within each text; 0 for an empty text."""
    totals = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f"
                                            else np.int64)])
    return totals[offsets[1:]] - totals[offsets[:-1]]
