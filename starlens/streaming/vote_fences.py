"""Outlier fences of the vote columns, kept current while review files land.

Each file's votes become a small quantile sketch. Sketches merge, so the fences
after a file follow from its own sketch and that of all files before it; no earlier
file is read again. A sketch holds the quartiles exactly up to some ten thousand
votes. Beyond, their ranks are off by less than 0.01 % of all votes, which the
sketch size sets (with a confidence of about 99 %).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlens.operators.quality import VOTE_COLUMNS, us_rows
from starlens.plans.landing_jobs import standardized_lines
from starlens.sources.landing import read_landed_files
from starlens.sources.snapshots import Snapshots
from starlens.streaming.landing_stream import _trigger

SKETCH_SIZE = 65_000
FENCE_COLUMNS = ("file_name", "column_name", "value_count", "q1", "q3", "fence")


def file_sketches(lines: DataFrame, marketplace: str = "US", size: int = SKETCH_SIZE) -> DataFrame:
    """Per landed file and vote column: the number of votes of one marketplace and their sketch."""
    votes = us_rows(standardized_lines(lines), marketplace).select("file_name", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value")) for c in VOTE_COLUMNS])))
    # Every line also stands for its file, so that files without votes have sketches too.
    files = lines.select("file_name", "arrived_at", F.explode(F.array(*map(F.lit, VOTE_COLUMNS))).alias("column_name"))
    return files.unionByName(votes.where("value is not null"), allowMissingColumns=True).groupBy(
        "file_name", "column_name").agg(F.min("arrived_at").alias("arrived_at"), F.count("value").alias("votes"),
                                        F.kll_sketch_agg_bigint("value", size).alias("sketch"))


def running_fences(sketches: DataFrame, before: DataFrame | None, multiplier: float = 1.5,
                   size: int = SKETCH_SIZE) -> DataFrame:
    """The fences after each file, and with the last one the sketch of all votes up to it.

    ``before`` has the votes and sketch of all earlier files for each vote column.
    Where no file follows, since empty ones have no lines, it comes back without a file name.
    The window passes over the files that landed together, one row each.
    """
    if before is not None:
        earlier = before.select(F.lit(None).cast("string").alias("file_name"), "column_name",
                                F.lit(None).cast("timestamp").alias("arrived_at"), "votes", "sketch")
        sketches = sketches.unionByName(earlier)
    arrival = Window.partitionBy("column_name").orderBy("arrived_at", "file_name")
    so_far = arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = sketches.select(
        "file_name", "column_name", F.lead(F.lit(False), 1, True).over(arrival).alias("last"),
        F.coalesce(F.sum("votes").over(so_far), F.lit(0)).alias("votes"),
        F.kll_merge_agg_bigint("sketch", size).over(so_far).alias("sketch"))
    quartiles = F.when(F.col("votes") > 0, F.kll_sketch_get_quantile_bigint(
        "sketch", F.array(F.lit(0.25), F.lit(0.75))))
    q1, q3 = F.col("quartiles")[0].cast("int"), F.col("quartiles")[1].cast("int")
    fence = q3.cast("double") + multiplier * (q3.cast("double") - q1.cast("double"))
    return merged.where(F.col("file_name").isNotNull() | F.col("last")).withColumn("quartiles", quartiles).select(
        "file_name", "column_name", "votes", q1.alias("q1"), q3.alias("q3"), fence.alias("fence"),
        F.when(F.col("last"), F.col("sketch")).alias("sketch"))


def start_vote_fences(spark: SparkSession, landing_root: str, folder: str, checkpoint_path: str,
                      max_files_per_trigger: int = 1000, available_now: bool = True, processing_time: str = None,
                      marketplace: str = "US") -> StreamingQuery:
    """Stream landed files under ``landing_root/landing`` into the fences kept in ``folder``.

    Each batch of files becomes one version of the stored fences, so a stop between
    any two writes neither loses a file nor counts it twice.
    """

    seen = None

    def apply(lines: DataFrame, batch: int) -> None:
        nonlocal seen
        stored = Snapshots(lines.sparkSession, folder, seen=seen)
        last = seen = stored.latest()
        if last is not None and int(last.note) >= batch:
            return  # written before a stop, although the stream has not noted it
        step, before = stored.begin(str(batch)), None
        if last is not None:
            before = stored.read("totals", last)
            step.carry(last, "fences")
        found = step.write(running_fences(file_sketches(lines, marketplace), before), "steps")
        step.write(found.where("file_name is not null").select(*FENCE_COLUMNS[:2], F.col("votes").alias("value_count"), *FENCE_COLUMNS[3:]), "fences")
        step.write(found.where("sketch is not null").select("column_name", "votes", "sketch"), "totals")
        seen = step.commit()

    lines = read_landed_files(spark, landing_root, streaming=True, max_files_per_trigger=max_files_per_trigger)
    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(apply)
    return _trigger(writer, available_now, processing_time).start()


def read_vote_fences(spark: SparkSession, folder: str) -> DataFrame:
    """The fences after every file that has landed: file_name, column_name, value_count, q1, q3, fence."""
    return Snapshots(spark, folder).read("fences")
