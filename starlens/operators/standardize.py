"""Standardization: raw review strings in, typed reviews out.

Every rule depends on its own column only, so the whole stage is one
projection plus the product-id filter; Catalyst fuses it into the scan's
whole-stage code and pushes ``product_id IS NOT NULL`` into the Parquet
reader. Nothing is deduplicated here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.parsing import (
    bucket_marketplace,
    default_category,
    default_votes,
    rating_from_text,
    strict_date,
    trim_spaces,
)
from starlens.schema import REVIEW_COLUMNS


def standardized_columns(marketplace: str = "US") -> dict:
    """The fifteen standardized review columns as expressions over the raw strings."""
    return {
        "marketplace": bucket_marketplace("marketplace", marketplace),
        "customer_id": F.col("customer_id").cast("string"),
        "review_id": F.col("review_id").cast("string"),
        "product_id": F.col("product_id").cast("string"),
        "product_parent": F.col("product_parent").cast("string"),
        "product_title": trim_spaces("product_title"),
        "product_category": default_category("product_category"),
        "star_rating": rating_from_text("star_rating"),
        "helpful_votes": default_votes("helpful_votes"),
        "total_votes": default_votes("total_votes"),
        "vine": F.col("vine"),
        "verified_purchase": F.col("verified_purchase"),
        "review_headline": F.col("review_headline"),
        "review_body": F.col("review_body"),
        "review_date": strict_date("review_date"),
    }


def standardize_reviews(raw: DataFrame, marketplace: str = "US") -> DataFrame:
    """Typed reviews: text rules, rating clamp, vote defaults, strict dates; product id required.

    Columns come out in the delivered order; any extra input columns follow
    unchanged. Repeated rows stay repeated.
    """
    exprs = standardized_columns(marketplace)
    extras = [c for c in raw.columns if c not in exprs]
    return raw.where(F.col("product_id").isNotNull()).select(
        *[exprs[c].alias(c) for c in REVIEW_COLUMNS], *extras
    )


def standardize_text(raw: DataFrame) -> DataFrame:
    """Only the text rules: marketplace bucket, ids as delivered, trimmed title, defaulted category."""
    exprs = standardized_columns()
    cols = ["marketplace", "customer_id", "review_id", "product_id",
            "product_parent", "product_title", "product_category"]
    return raw.where(F.col("product_id").isNotNull()).select(
        *[exprs[c].alias(c) for c in cols]
    )


def standardize_rating(raw: DataFrame) -> DataFrame:
    """Delivered rating text beside its clamped integer rating."""
    return raw.where(F.col("product_id").isNotNull()).select(
        "review_id",
        F.col("star_rating").alias("raw_rating"),
        rating_from_text("star_rating").alias("star_rating"),
    )


def standardize_votes(raw: DataFrame) -> DataFrame:
    """Vote counts: missing -> 0, junk -> NULL, numbers -> their integer part."""
    return raw.where(F.col("product_id").isNotNull()).select(
        "review_id",
        default_votes("helpful_votes").alias("helpful_votes"),
        default_votes("total_votes").alias("total_votes"),
    )


def standardize_date(raw: DataFrame) -> DataFrame:
    """Delivered date text beside its strict ``yyyy-MM-dd`` parse."""
    return raw.where(F.col("product_id").isNotNull()).select(
        "review_id",
        F.col("review_date").alias("raw_date"),
        strict_date("review_date").alias("review_date"),
    )


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL; tests run it over the same tables
# and compare. ``review_rows`` is the raw table.
# ---------------------------------------------------------------------------


def sql_lenient_int(x: str) -> str:
    """DuckDB text of the lenient integer parse of ``x``."""
    return (
        f"TRY_CAST(NULLIF(regexp_extract(trim({x}, ' '), "
        f"'^([+-]?[0-9]+)(?:[.][0-9]*)?$', 1), '') AS INTEGER)"
    )


def sql_rating(x: str) -> str:
    v = sql_lenient_int(x)
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {v} < 1 THEN 1 "
            f"WHEN {v} > 5 THEN 5 ELSE {v} END")


def sql_votes(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN 0 ELSE {sql_lenient_int(x)} END"


def sql_date(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN TRY_CAST({x} AS DATE) END")


STANDARDIZED_REVIEWS_SQL = f"""
SELECT
  CASE WHEN marketplace = 'US' THEN 'US' ELSE 'OTHER' END AS marketplace,
  customer_id, review_id, product_id, product_parent,
  trim(product_title, ' ') AS product_title,
  coalesce(trim(product_category, ' '), 'unknown') AS product_category,
  {sql_rating('star_rating')} AS star_rating,
  {sql_votes('helpful_votes')} AS helpful_votes,
  {sql_votes('total_votes')} AS total_votes,
  vine, verified_purchase, review_headline, review_body,
  {sql_date('review_date')} AS review_date
FROM review_rows
WHERE product_id IS NOT NULL
"""

STANDARDIZED_TEXT_SQL = """
SELECT marketplace, customer_id, review_id, product_id, product_parent,
       product_title, product_category
FROM ({std}) std
""".format(std=STANDARDIZED_REVIEWS_SQL)

STANDARDIZED_RATING_SQL = f"""
SELECT review_id, star_rating AS raw_rating, {sql_rating('star_rating')} AS star_rating
FROM review_rows WHERE product_id IS NOT NULL
"""

STANDARDIZED_VOTES_SQL = f"""
SELECT review_id, {sql_votes('helpful_votes')} AS helpful_votes,
       {sql_votes('total_votes')} AS total_votes
FROM review_rows WHERE product_id IS NOT NULL
"""

STANDARDIZED_DATE_SQL = f"""
SELECT review_id, review_date AS raw_date, {sql_date('review_date')} AS review_date
FROM review_rows WHERE product_id IS NOT NULL
"""
