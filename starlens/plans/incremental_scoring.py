"""Incremental model scoring: score only the backlog, append to the scorer cache.

The scorer cache (``review_id, run_id, scored_at, logits``) holds every model
scoring so far. A run scores the texts of those clean reviews that have no valid
cached scoring and appends the results under a new run id. Reruns therefore never
repeat inference. A text whose scoring failed has NULL logits and stays in the
backlog for the next run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.sentiment import valid_logits
from starlens.lineage import materialize
from starlens.operators.sentiment import latest_logits, sentiment_backlog
from starlens.sources.sinks import publish_table, qualified, stored_table

CACHE, TEXTS, RUNS = "scorer_cache", "scored_texts", "scoring_runs"


def open_cache(logits: DataFrame, namespace: str) -> DataFrame:
    """The stored scorer cache of ``namespace``; a new one begins with ``logits``."""
    held = stored_table(logits.sparkSession, CACHE, namespace)
    return publish_table(logits, CACHE, namespace) if held is None else held


def score_backlog(clean: DataFrame, namespace: str, with_logits) -> DataFrame:
    """Score the backlog of ``clean`` against the cache of ``namespace`` and append the results.

    ``with_logits`` adds the column ``logits`` to rows with a ``review_body``.
    The whole text counts; of several texts of one review the smallest is scored.
    Returns the appended rows. ``scored_texts`` gets the length and hash of each
    scored text, and ``scoring_runs`` the number of texts and failures of the run.
    The cache comes last: after a stop before that, the next run scores the same
    texts again.
    """
    spark = clean.sparkSession
    cache = spark.table(qualified(namespace, CACHE))
    backlog = sentiment_backlog(clean, latest_logits(cache), max_chars=None)
    last = cache.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("run"),
                     F.coalesce(F.max(F.unix_micros("scored_at")), F.lit(0)).alias("at")).first()
    now = F.greatest(F.unix_micros(F.current_timestamp()), F.lit(last["at"] + 1))
    scored = materialize(with_logits(backlog.withColumnRenamed("sentiment_text", "review_body")).select(
        "review_id", F.lit(last["run"] + 1).cast("long").alias("run_id"), F.timestamp_micros(now).alias("scored_at"),
        F.when(valid_logits("logits"), F.col("logits")).alias("logits"),
        F.char_length("review_body").cast("long").alias("text_chars"), F.sha2("review_body", 256).alias("text_sha256")))

    def append(rows: DataFrame, table: str) -> None:
        if stored_table(spark, table, namespace) is not None:
            rows.write.mode("append").saveAsTable(qualified(namespace, table))
        else:
            publish_table(rows, table, namespace)

    append(scored.select("review_id", "run_id", "text_chars", "text_sha256"), TEXTS)
    append(scored.groupBy("run_id").agg(F.count("*").alias("texts"), F.count_if(F.col("logits").isNull())
                                        .alias("failed_texts")), RUNS)
    new_rows = scored.select(*cache.columns)
    append(new_rows, CACHE)
    return new_rows
