"""Exact duplicates by an extendible-hash index kept in shared files.

Texts are equal when they are identical after each run of white space becomes
one space. A directory addresses buckets by the leading bits of a text's hash:
where a bucket would hold more entries than its capacity, the directory doubles
there until the halves fit. Rows are then inserted into their buckets, and the
entry that a row meets there decides: it holds the id that stays and the number
of rows that came to it. Each task owns a range of buckets and writes their
entries sorted by hash, where later loads find them (``known_texts``).

Entries with the same hash form a chain, told apart by digest. That a digest
stands for one text only is checked on the texts themselves: whole texts are
grouping keys, so their bytes are compared. Copies collapse within each task
before anything is shuffled; a text held by a third of all rows reaches the
shuffle once per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.support import SPACES, repeat_rows, row_identity, shared_folder, store

#: Entries that one bucket may hold before the directory doubles.
BUCKET_CAPACITY = 20_000
#: Where full buckets would be more than this, they hold more entries instead, so that every task can
#: keep the directory: it has at most 16 cells for each, 2 MB in all.
MOST_BUCKETS = 8_192
KEY = ["bucket", "key_hash", "text_sha256"]


def normalized(text) -> Column:
    """The text with each run of white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def directory(hashes: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """(cell, bucket, depth) for each used cell of the directory over distinct ``hashes`` (key_hash).

    A cell is the first ``depth`` bits of a hash. A bucket is the shortest
    prefix that holds at most ``capacity`` hashes; it is written as the prefix
    with a 1 before it.
    """
    held = hashes.count()
    capacity = max(capacity, held // MOST_BUCKETS)
    depth = max(1, (8 * held // capacity).bit_length())
    cells = hashes.groupBy(F.shiftrightunsigned("key_hash", 64 - depth).alias("cell")).count()
    at_depth = cells.select("cell", "count", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits"))
    prefix = F.expr(f"shiftleft(1L, bits) + shiftright(cell, {depth} - bits)")
    at_depth = at_depth.withColumn("bucket", prefix)
    fits = (at_depth.groupBy("bucket").agg(F.sum("count").alias("held"))
            .where((F.col("held") <= capacity) | (F.col("bucket") >= 1 << depth)))
    return at_depth.join(fits, "bucket").groupBy("cell").agg(
        F.min("bucket").alias("bucket"), F.lit(depth).alias("depth"))


def _addressed(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """``rows`` (key_hash) with the bucket of each; rows whose cell is unused have none."""
    depth = cells.agg(F.coalesce(F.max("depth"), F.lit(1))).first()[0]
    return rows.withColumn("cell", F.shiftrightunsigned("key_hash", 64 - depth)).join(
        F.broadcast(cells.select("cell", "bucket")), "cell", "left").drop("cell")


def _insert(docs: DataFrame, folder: str, capacity: int, key_hash: Callable[[Column], Column]) -> DataFrame:
    """Write the index of ``docs`` to ``folder``; returns the rows with their buckets and keys."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", *row_identity(), normalized(F.col("text")).alias("text")).withColumn(
        "key_hash", key_hash(F.col("text")))
    rows = store(texts.select("doc_id", "_row_id", "_row_text", "key_hash", F.sha2("text", 256).alias("text_sha256"),
                              F.monotonically_increasing_id().alias("row_number")))
    directory(store(rows.select("key_hash").distinct()), capacity).write.parquet(f"{folder}/directory")
    cells = spark.read.parquet(f"{folder}/directory")
    rows = _addressed(rows, cells)
    entries = rows.groupBy(*KEY).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"),
        F.coalesce(F.min_by("row_number", "doc_id"), F.min("row_number")).alias("keep_row"))
    compared = (texts.groupBy("key_hash", "text").agg(F.count("*").alias("n"))
                .groupBy("key_hash", F.sha2("text", 256).alias("text_sha256")).agg(F.count("*").alias("texts")))
    size = F.when(F.col("texts") > 1, F.raise_error(F.lit("different texts share a digest"))).otherwise(
        F.col("group_size"))
    (entries.join(compared, KEY[1:]).select(*KEY, "keep_id", "keep_row", size.cast("long").alias("group_size"))
     .repartitionByRange("bucket", "key_hash").sortWithinPartitions("bucket", "key_hash")
     .write.parquet(f"{folder}/buckets"))
    return rows


def _grouped_rows(docs: DataFrame, capacity: int, key_hash: Callable[[Column], Column] = F.xxhash64,
                  folder: str | None = None) -> DataFrame:
    folder = folder or shared_folder(docs.sparkSession)
    rows = _insert(docs, folder, capacity, key_hash)
    return rows.join(docs.sparkSession.read.parquet(f"{folder}/buckets"), KEY).select(
        "doc_id", "keep_id", "group_size", (F.col("row_number") == F.col("keep_row")).alias("kept"), "text_sha256",
        "_row_id", "_row_text")


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_CAPACITY, folder: str | None = None,
                     key_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), with the row that stays for its text.

    Returns doc_id, keep_id (smallest doc_id among equal texts), group_size,
    kept (true for exactly one row of each group, also among repeated rows) and
    text_sha256 (of the normalized text). A NULL text equals an empty one. A
    NULL doc_id comes after all others; a group without any id has a NULL
    keep_id. An empty table gives an empty result. Other columns of ``docs``
    are ignored. The index is written to ``folder``, which must be new, where
    later loads can use it; without one it goes to the session's shared folder.
    ``key_hash`` gives the 64-bit hash of a text.
    """
    return _grouped_rows(docs, capacity, key_hash, folder).drop("_row_id", "_row_text")


def without_exact_duplicates(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """``docs`` with one row for each distinct text, all of its columns as they are."""
    kept = _grouped_rows(docs, capacity).where("kept")
    return repeat_rows(docs, kept.select("_row_id", "_row_text", F.lit(1).alias("copies")))


def known_texts(docs: DataFrame, folder: str, key_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Which rows of a later load repeat a text of the load whose index lies in ``folder``.

    Returns one row per row of ``docs``: doc_id, known (whether the text is in
    its bucket) and keep_id (the id that stays for it there; NULL where the text
    is new or came without an id). ``key_hash`` must be that of the index.
    """
    spark = docs.sparkSession
    text = normalized(F.col("text"))
    rows = _addressed(docs.select("doc_id", key_hash(text).alias("key_hash"), F.sha2(text, 256).alias("text_sha256")),
                      spark.read.parquet(f"{folder}/directory"))
    held = spark.read.parquet(f"{folder}/buckets").select(*KEY, "keep_id", F.lit(True).alias("known"))
    return rows.join(held, KEY, "left").select("doc_id", F.coalesce("known", F.lit(False)).alias("known"), "keep_id")
