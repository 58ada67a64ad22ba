"""Landed review files: raw TSV files dropped into a landing folder.

The unit of work is a *line table*: one row per text line with the file
name, the 1-based line number and the file's arrival time. Line 1 of each
file is its header; every other non-empty line is one review whose fifteen
tab-separated fields fill the review columns by position.

``read_landed_files`` turns raw files into a line table (batch or stream);
``parse_review_lines`` turns a line table into review rows. Parsing is a
narrow projection on each line, so it scales with the number of lines and
keeps ``file_name`` and ``line_no`` for lineage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.schema import RAW_REVIEW_SCHEMA, REVIEW_COLUMNS, REVIEW_HEADER

N_FIELDS = len(REVIEW_COLUMNS)


def _unquoted_fields(line: Column) -> list:
    parts = F.split(line, "\t", -1)
    return [F.nullif(F.get(parts, i), F.lit("")).alias(c) for i, c in enumerate(REVIEW_COLUMNS)]


def _quoted_fields(line: Column) -> list:
    parsed = F.from_csv(line, RAW_REVIEW_SCHEMA.simpleString(),
                        {"sep": "\t", "mode": "PERMISSIVE"})
    return [parsed[c].alias(c) for c in REVIEW_COLUMNS]


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry a review: not line 1 (the header slot) and not empty."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def parse_review_lines(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Review rows of landed files, one per data line, fields as strings.

    Unquoted (default): split at every tab; missing fields NULL, fields past
    the fifteenth dropped, empty fields NULL, nothing trimmed, double quotes
    ordinary characters. ``quoted=True`` applies the CSV reader's default
    double-quote handling to each line instead, and like that reader also
    skips lines holding only blanks.
    Line 1 of every file is skipped whatever it holds.
    """
    if quoted:
        # Like the CSV file reader, also skip lines of only blanks and control characters.
        rows = data_lines(lines).where(~F.col("line").rlike(r"^[\x00-\x20]*$"))
        return rows.select("file_name", "line_no", *_quoted_fields(F.col("line")))
    return data_lines(lines).select("file_name", "line_no", *_unquoted_fields(F.col("line")))


def field_count(line: Column) -> Column:
    """Fields of a tab-separated line: tabs plus one."""
    return F.size(F.split(line, "\t", -1))


def header_check(lines: DataFrame, header: str = REVIEW_HEADER) -> DataFrame:
    """Per landed file: arrival, line count, header validity, data/short/long line counts.

    Files with a wrong or missing header are reported, not rejected. One
    grouped aggregate over the lines.
    """
    after_header = F.col("line_no") > 1
    non_empty = after_header & (F.col("line") != "")
    n = field_count(F.col("line"))
    return lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line") == F.lit(header))),
                   F.lit(False)).alias("header_ok"),
        F.count_if(non_empty).alias("data_rows"),
        F.count_if(non_empty & (n < N_FIELDS)).alias("short_rows"),
        F.count_if(non_empty & (n > N_FIELDS)).alias("long_rows"),
    )


def damaged_lines(lines: DataFrame, header: str = REVIEW_HEADER) -> DataFrame:
    """Landed lines that loading does not take as they stand, with ``field_count`` and ``reason``.

    ``not_header``: a first line that is no header, which loading skips all the same;
    ``short`` and ``long``: later lines whose fields loading pads or cuts. Empty lines
    hold nothing and are left out. Loading itself does not change.
    """
    fields = field_count(F.col("line"))
    reason = (F.when(F.col("line_no") == 1, F.when(F.col("line") != F.lit(header), F.lit("not_header")))
              .when(F.col("line") == "", F.lit(None)).when(fields < N_FIELDS, F.lit("short"))
              .when(fields > N_FIELDS, F.lit("long")))
    return lines.select("file_name", "line_no", "arrived_at", "line", fields.alias("field_count"),
                        reason.alias("reason")).where(F.col("reason").isNotNull())


def relative_name(path: Column, root: str) -> Column:
    """Path of a file relative to ``root`` (both as URIs or plain paths)."""
    # Spark reports paths as URIs, where a plus sign stands for itself.
    plain = F.url_decode(F.replace(F.regexp_replace(path, r"^file:(//)?", ""), F.lit("+"), F.lit("%2B")))
    root_plain = root.rstrip("/").replace("file://", "").replace("file:", "")
    return F.when(
        F.startswith(plain, F.lit(root_plain + "/")),
        F.substring(plain, len(root_plain) + 2, 1 << 30),
    ).otherwise(path)


#: More bytes than any file has: a scan with this cost of opening a file puts each file into a task of its own.
WHOLE_FILE = 1 << 45


def one_task_per_file(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark``, in which each file is read by one task from its first line on."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    session.conf.set("spark.sql.files.maxPartitionBytes", WHOLE_FILE)
    session.conf.set("spark.sql.files.openCostInBytes", WHOLE_FILE)
    return session


def numbered_lines(rows: DataFrame) -> DataFrame:
    """Lines read as (path, block, place, ...) with their number in the file as ``line_no``.

    ``block`` is where the part of the file begins that a task read, and
    ``place`` rises by one from line to line within it. Counting the lines of
    each part gives the number of lines before it, one row per part.
    """
    parts = rows.groupBy("path", "block").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))).drop("held")
    return rows.join(parts, ["path", "block"]).withColumn(
        "line_no", F.col("before") + F.col("place") - F.col("first") + 1)


def number_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each file from 1; a task gets the lines of whole files, one file after the other."""
    path, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = batch.column(0).dictionary_encode()
        places = np.arange(batch.num_rows)
        starts = np.flatnonzero(np.diff(np.asarray(paths.indices), prepend=-1))
        numbers = places - np.repeat(starts, np.diff(np.append(starts, batch.num_rows))) + 1
        if paths[0].as_py() == path:
            numbers[:starts[1] if len(starts) > 1 else None] += seen
        path, seen = paths[-1].as_py(), int(numbers[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers)], names=[*batch.schema.names, "line_no"])


def read_landed_files(spark: SparkSession, root: str, subdir: str = "landing",
                      streaming: bool = False, max_files_per_trigger: int = None) -> DataFrame:
    """Line table of the ``*.tsv`` files under ``root/subdir``, at any depth.

    Lines end with ``\\n`` or ``\\r\\n``; a final line break ends the last line
    rather than opening an empty one, and an empty file has no lines. File
    names are reported relative to ``root``; the arrival time is the file's
    modification time. Files may have any size: a batch read splits large ones
    over several tasks. With ``streaming`` the folder is watched and new files
    are picked up once each, in modification-time order, each by one task; the
    stream belongs to a session of its own.
    """
    if streaming:
        # Files count by name, not by age: one that is moved in late still has its old date.
        reader = one_task_per_file(spark).readStream.option("maxFileAge", "36500d")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = spark.read
    files = (reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.tsv").load(f"{root.rstrip('/')}/{subdir}"))
    rows = files.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.regexp_replace("value", r"\r\z", "").alias("line"))
    if streaming:
        rows = rows.mapInArrow(number_in_order, T.StructType(
            [*rows.schema.fields, T.StructField("line_no", T.LongType())]))
    else:
        rows = numbered_lines(rows.withColumn("place", F.monotonically_increasing_id()))
    return rows.select(relative_name(F.col("path"), root).alias("file_name"), "line_no", "arrived_at", "line")


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL over the line table ``review_file_lines``.
# ---------------------------------------------------------------------------

_SQL_FIELDS = ",\n  ".join(
    f"NULLIF(string_split(line, chr(9))[{i + 1}], '') AS {c}" for i, c in enumerate(REVIEW_COLUMNS)
)

UNQUOTED_REVIEW_LINES_SQL = f"""
SELECT file_name, line_no,
  {_SQL_FIELDS}
FROM review_file_lines WHERE line_no > 1 AND line <> ''
"""

HEADER_CHECK_SQL = f"""
SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS line_count,
  coalesce(bool_or(line_no = 1 AND line = '{REVIEW_HEADER.replace(chr(9), "' || chr(9) || '")}'), false) AS header_ok,
  count(*) FILTER (WHERE line_no > 1 AND line <> '') AS data_rows,
  count(*) FILTER (WHERE line_no > 1 AND line <> '' AND len(string_split(line, chr(9))) < {N_FIELDS}) AS short_rows,
  count(*) FILTER (WHERE line_no > 1 AND line <> '' AND len(string_split(line, chr(9))) > {N_FIELDS}) AS long_rows
FROM review_file_lines GROUP BY file_name
"""

DAMAGED_LINES_SQL = f"""
SELECT * FROM (
  SELECT file_name, line_no, arrived_at, line, CAST(len(string_split(line, chr(9))) AS INTEGER) AS field_count,
    CASE WHEN line_no = 1 THEN
           CASE WHEN line <> '{REVIEW_HEADER.replace(chr(9), "' || chr(9) || '")}' THEN 'not_header' END
         WHEN line = '' THEN NULL
         WHEN len(string_split(line, chr(9))) < {N_FIELDS} THEN 'short'
         WHEN len(string_split(line, chr(9))) > {N_FIELDS} THEN 'long' END AS reason
  FROM review_file_lines)
WHERE reason IS NOT NULL
"""
