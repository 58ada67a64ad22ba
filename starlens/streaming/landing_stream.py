"""Streaming loads of landed review files.

Two stages, each a Structured Streaming query with its own checkpoint:

1. ``start_review_load``: landed TSV files -> review table (append).
   The file source picks up each new file once, whole, oldest first; the
   Parquet sink commits each micro-batch atomically through its metadata
   log, so after a stop the query resumes with exactly the files it had
   not committed. Rows are parsed, standardized and kept when they are US
   reviews with a valid date and rating. Votes are not clipped: fences need
   the whole table.

2. ``start_product_scores`` / ``start_monthly_trend``: review table (read as
   a stream) -> running aggregates. Sums and counts per product, or per
   calendar month, live in the checkpointed state store, so every row
   counts once across restarts. There is no watermark: a late review, dated
   long before its file arrived, still counts in its own month, and the
   state is bounded by the number of products or months, not by time.
   Each micro-batch rewrites the aggregate table from the full state
   (complete mode), which keeps the table equal to a batch computation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starlens.operators.scoring import RATING_WEIGHT, SENTIMENT_WEIGHT
from starlens.operators.sentiment import lexicon_sentiment
from starlens.operators.standardize import standardize_reviews
from starlens.plans.landing_jobs import LINEAGE, standardized_lines
from starlens.schema import RAW_REVIEW_SCHEMA, REVIEW_COLUMNS
from starlens.sources.landing import read_landed_files


def review_table_schema(spark: SparkSession) -> T.StructType:
    """Schema of the streamed review table: file lineage plus standardized columns."""
    std = standardize_reviews(spark.createDataFrame([], RAW_REVIEW_SCHEMA))
    fields = [T.StructField("file_name", T.StringType(), True),
              T.StructField("line_no", T.LongType(), True)]
    return T.StructType(fields + [std.schema[c] for c in REVIEW_COLUMNS])


def kept_reviews(lines: DataFrame, marketplace: str = "US") -> DataFrame:
    """Standardized rows of landed lines that are valid reviews of one marketplace."""
    std = standardized_lines(lines)
    return std.where(
        (F.col("marketplace") == F.lit(marketplace))
        & F.col("review_date").isNotNull()
        & F.col("star_rating").isNotNull()
    ).select(*LINEAGE, *REVIEW_COLUMNS)


def _trigger(writer, available_now: bool, processing_time: str):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def start_review_load(spark: SparkSession, landing_root: str, table_path: str,
                      checkpoint_path: str, max_files_per_trigger: int = None,
                      available_now: bool = True, processing_time: str = None,
                      marketplace: str = "US") -> StreamingQuery:
    """Stream landed files under ``landing_root/landing`` into a Parquet review table."""
    lines = read_landed_files(spark, landing_root, streaming=True,
                              max_files_per_trigger=max_files_per_trigger)
    writer = (
        kept_reviews(lines, marketplace).writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start()


def read_review_stream(spark: SparkSession, table_path: str,
                       max_files_per_trigger: int = None) -> DataFrame:
    """The streamed review table, itself read as a stream."""
    reader = spark.readStream.schema(review_table_schema(spark))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path)


def _overwrite_into(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def product_score_state(reviews: DataFrame, terms: DataFrame) -> DataFrame:
    """Running per-product sums over a review stream, with the derived scores."""
    scored = lexicon_sentiment(reviews, terms)
    return scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("star_rating").alias("rating_sum"),
        F.sum("sentiment_score").alias("sentiment_sum"),
    )


def product_scores_from_state(state: DataFrame, rating_weight=RATING_WEIGHT,
                              sentiment_weight=SENTIMENT_WEIGHT) -> DataFrame:
    rating = F.col("rating_sum") / F.col("review_count")
    sentiment = F.col("sentiment_sum") / F.col("review_count")
    return state.select(
        "product_id",
        rating.alias("average_product_rating"),
        sentiment.alias("sentiment_score"),
        (F.lit(float(rating_weight)) * rating
         + F.lit(float(sentiment_weight)) * sentiment).alias("final_product_score"),
    )


def start_product_scores(spark: SparkSession, review_table_path: str, terms: DataFrame,
                         scores_path: str, checkpoint_path: str,
                         max_files_per_trigger: int = None, available_now: bool = True,
                         processing_time: str = None) -> StreamingQuery:
    """Keep a product score table current as reviews stream in."""
    state = product_score_state(read_review_stream(spark, review_table_path,
                                                   max_files_per_trigger), terms)
    writer = (
        product_scores_from_state(state).writeStream
        .outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_overwrite_into(scores_path))
    )
    return _trigger(writer, available_now, processing_time).start()


def monthly_trend_state(reviews: DataFrame) -> DataFrame:
    """Running review count and rating sum per calendar month of the review date."""
    return reviews.groupBy(
        F.year("review_date").alias("year"), F.month("review_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("review_count"), F.sum("star_rating").alias("rating_sum"))


def start_monthly_trend(spark: SparkSession, review_table_path: str, trend_path: str,
                        checkpoint_path: str, max_files_per_trigger: int = None,
                        available_now: bool = True,
                        processing_time: str = None) -> StreamingQuery:
    """Keep the monthly review trend current as reviews stream in; late rows included."""
    state = monthly_trend_state(read_review_stream(spark, review_table_path,
                                                   max_files_per_trigger))
    trend = state.select(
        "year", "month", F.col("review_count").cast("bigint").alias("review_count"),
        (F.col("rating_sum") / F.col("review_count")).alias("avg_rating"),
    )
    writer = (
        trend.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_overwrite_into(trend_path))
    )
    return _trigger(writer, available_now, processing_time).start()


def run_to_completion(query: StreamingQuery, timeout_seconds: float = None) -> None:
    """Wait for an ``availableNow`` query to process everything it found, then stop."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
