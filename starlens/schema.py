"""Column names and schemas of the review data."""

from pyspark.sql import types as T

# The fifteen review columns, in the order of the tab-separated review dumps.
REVIEW_COLUMNS = (
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
)

# Header line of a landed review file: the column names joined by tabs.
REVIEW_HEADER = "\t".join(REVIEW_COLUMNS)

# Raw reviews arrive as text: every column is a nullable string.
RAW_REVIEW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in REVIEW_COLUMNS]
)

# One row per text line of a landed review file.
LANDED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Cached output of a five-class sentiment scorer.
REVIEW_LOGITS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("scored_at", T.TimestampType(), False),
        T.StructField("logits", T.ArrayType(T.DoubleType(), True), True),
    ]
)

# Word list of the lexicon sentiment scorer.
SENTIMENT_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("term_id", T.LongType(), False),
        T.StructField("term", T.StringType(), False),
        T.StructField("polarity", T.IntegerType(), False),
        T.StructField("lang", T.StringType(), False),
    ]
)

# Columns of the master trust-score table.
MASTER_COLUMNS = (
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "average_product_rating",
    "sentiment_score",
    "final_product_score",
    "final_company_score",
)


def missing_columns(df, required=REVIEW_COLUMNS):
    """Names in ``required`` that ``df`` lacks, in order."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_review_columns(df, required=REVIEW_COLUMNS):
    """Fail fast, before any Spark job, when review columns are missing.

    Extra columns are allowed and pass through untouched.
    """
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"review input lacks columns: {', '.join(missing)}")
    return df
