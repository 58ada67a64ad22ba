"""Reading review tables and tab-separated review dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.schema import (
    RAW_REVIEW_SCHEMA,
    REVIEW_LOGITS_SCHEMA,
    SENTIMENT_TERMS_SCHEMA,
    require_review_columns,
)
from starlens.sources.landing import relative_name


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer splits than the session's parallelism.

    A table stored as one or two large row groups is read by one or two
    tasks, leaving the rest of the cluster idle during the per-row work
    (parsing, sentiment). Such inputs are redistributed round-robin;
    inputs already split at least that finely are returned unchanged, so
    large tables never pay for the extra shuffle. Filters and column
    pruning still reach the scan below the redistribution.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) read the input as is.
        return df
    if splits < parallelism:
        return df.repartition(parallelism)
    return df


def read_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review records (all strings), checked for the fifteen review columns."""
    rows = spark.read.parquet(table_path(data_dir, "review_rows"))
    return spread(require_review_columns(rows))


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of landed review files: file_name, line_no, arrived_at, line."""
    return spread(spark.read.parquet(table_path(data_dir, "review_file_lines")))


def read_review_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached scorer output: review_id, run_id, scored_at, logits."""
    return spread(
        spark.read.schema(REVIEW_LOGITS_SCHEMA).parquet(table_path(data_dir, "review_logits"))
    )


def read_sentiment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word list of the lexicon scorer: term_id, term, polarity, lang."""
    return spark.read.schema(SENTIMENT_TERMS_SCHEMA).parquet(
        table_path(data_dir, "sentiment_terms")
    )


def read_sentiment_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files of a sentiment network, ``model.onnx`` and ``tokenizer.json``: file_name, content_base64."""
    return spark.read.schema("file_name string, content_base64 string").parquet(table_path(data_dir, "sentiment_network"))


def read_review_tsv(spark: SparkSession, path: str, quoted: bool = True,
                    declared_schema: bool = True, name_root: str = None) -> DataFrame:
    """Tab-separated review dumps with a header line; every field a string.

    With ``declared_schema`` the fifteen review columns are read by position
    and the header line of each file is skipped; otherwise column names come
    from the header, extra columns are kept, and the review columns are
    checked. ``quoted=False`` turns off double-quote handling, for dumps
    whose texts contain stray quotes. Empty fields read as NULL and nothing
    is trimmed. ``path`` may be a folder, searched at any depth, or a glob. With ``name_root`` each
    row also carries ``file_name``, its file's path relative to that folder.
    """
    reader = spark.read.options(
        header=True,
        sep="\t",
        quote='"' if quoted else "",
        mode="PERMISSIVE",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        recursiveFileLookup=True,
    )
    if declared_schema:
        rows = reader.schema(RAW_REVIEW_SCHEMA).csv(path)
    else:
        rows = require_review_columns(reader.option("inferSchema", False).csv(path))
    if name_root is not None:
        rows = rows.select(relative_name(F.col("_metadata.file_path"), name_root)
                           .alias("file_name"), *rows.columns)
    return rows
