"""Reports: small aggregates of the clean, scored and master tables.

Each report returns a DataFrame; nothing is collected or drawn here. All of
them are grouped aggregates with partial aggregation, so their cost is one
pass over the input and a shuffle of at most one row per group and task.
Rank columns are computed after the top-k cut, over at most k rows.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from starlens.functions.parsing import rating_from_text, strict_date
from starlens.operators.quality import CLEAN_REVIEWS_SQL
from starlens.operators.ranking import top_ranked
from starlens.operators.scoring import MASTER_SCORES_SQL
from starlens.operators.sentiment import LEXICON_SENTIMENT_SQL
from starlens.operators.standardize import sql_date, sql_rating

# Score histograms: 16 bins of a quarter star over [1, 5].
HIST_LOW, HIST_HIGH, HIST_WIDTH = 1.0, 5.0, 0.25

# A score this close to a bin edge counts as lying on the edge.
EDGE_TOLERANCE = 1e-9


def _row_count(count_col):
    return F.count(F.lit(1)) if count_col is None else F.sum(count_col)


def top_categories(rows: DataFrame, top_n: int = 10, count_col: str = None) -> DataFrame:
    """Categories with the most reviews; ties broken by category name.

    ``rows`` holds one row per review (master or clean rows carry the same
    categories one to one), or pre-counted rows whose counts are in
    ``count_col``.
    """
    counts = rows.groupBy("product_category").agg(
        _row_count(count_col).cast("bigint").alias("review_count"))
    order = [F.col("review_count").desc(), F.col("product_category").asc()]
    top = counts.orderBy(*order).limit(top_n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_category", "review_count",
    )


def rating_distribution(clean: DataFrame) -> DataFrame:
    """Reviews per star with the total and the share in percent (one decimal, half to even).

    The percentage is rounded in exact integer arithmetic, so 1 of 16 is 6.2.
    """
    counts = clean.groupBy("star_rating").agg(F.count(F.lit(1)).alias("review_count"))
    with_total = counts.withColumn("total", F.sum("review_count").over(Window.partitionBy()))
    scaled = F.col("review_count") * F.lit(1000)
    q = F.floor(scaled / F.col("total")).cast("bigint")
    r = scaled - q * F.col("total")
    tenths = (
        F.when(r * 2 > F.col("total"), q + 1)
        .when((r * 2 == F.col("total")) & (q % 2 == 1), q + 1)
        .otherwise(q)
    )
    return with_total.select(
        "star_rating", "review_count", F.col("total").cast("bigint").alias("total"),
        (tenths / F.lit(10.0)).alias("percentage"),
    ).orderBy("star_rating")


def score_histogram(master: DataFrame, score: str, low: float = HIST_LOW,
                    high: float = HIST_HIGH, width: float = HIST_WIDTH,
                    count_col: str = None) -> DataFrame:
    """Count of master rows per score bin [low + b*width, low + (b+1)*width).

    The top edge ``high`` falls in the last bin; NULL and out-of-range scores
    fall in none. Only non-empty bins are returned. With ``count_col`` each
    input row stands for that many master rows sharing its score.
    """
    n_bins = int(round((high - low) / width))
    s = F.col(score)
    in_range = (s >= F.lit(low - EDGE_TOLERANCE)) & (s <= F.lit(high + EDGE_TOLERANCE))
    raw_bin = F.floor((s - F.lit(low)) / F.lit(width) + F.lit(EDGE_TOLERANCE / width))
    b = F.least(F.greatest(raw_bin, F.lit(0)), F.lit(n_bins - 1))
    weight = F.lit(1) if count_col is None else F.col(count_col)
    binned = master.where(in_range).select(b.cast("int").alias("b"), weight.alias("w"))
    counts = binned.groupBy("b").agg(F.sum("w").cast("bigint").alias("review_count"))
    start = F.lit(low) + F.col("b") * F.lit(width)
    return counts.select(
        start.alias("bin_start"), (start + F.lit(width)).alias("bin_end"), "review_count"
    ).orderBy("bin_start")


def product_histogram_from_scores(products: DataFrame) -> DataFrame:
    """``product_score_histogram`` from product scores with their review counts:
    every review of a product carries its product's score."""
    return score_histogram(products, "final_product_score", count_col="review_count")


def company_histogram_from_scores(companies: DataFrame) -> DataFrame:
    """``company_score_histogram`` from company scores with their review counts;
    reviews without a parent have no company score and are left out."""
    named = companies.where(F.col("product_parent").isNotNull())
    return score_histogram(named, "final_company_score", count_col="review_count")


def product_score_histogram(master: DataFrame) -> DataFrame:
    """Histogram of ``final_product_score`` over master rows (one value per review)."""
    return score_histogram(master, "final_product_score")


def company_score_histogram(master: DataFrame) -> DataFrame:
    """Histogram of ``final_company_score`` over master rows; NULL scores left out."""
    return score_histogram(master, "final_company_score")


def category_trust_scores(master: DataFrame, top_n: int = 15) -> DataFrame:
    """Categories ranked by their reviews' mean product score, mean company score beside it."""
    agg = master.groupBy("product_category").agg(
        F.avg("final_product_score").alias("avg_product_score"),
        F.avg("final_company_score").alias("avg_company_score"),
    )
    return _rank_categories(agg, top_n)


def category_trust_from_rollup(scored_rollup: DataFrame, top_n: int = 15) -> DataFrame:
    """``category_trust_scores`` from groups of master rows that share their scores.

    ``scored_rollup`` has product_category, n (rows), final_product_score and
    final_company_score (NULL for rows without a company); the means are
    weighted by n, which equals averaging the master rows themselves.
    """
    n = F.col("n")
    has_company = F.col("final_company_score").isNotNull()
    agg = scored_rollup.groupBy("product_category").agg(
        (F.sum(n * F.col("final_product_score")) / F.sum(n)).alias("avg_product_score"),
        (F.sum(F.when(has_company, n * F.col("final_company_score")))
         / F.sum(F.when(has_company, n))).alias("avg_company_score"),
    )
    return _rank_categories(agg, top_n)


def _rank_categories(agg: DataFrame, top_n: int) -> DataFrame:
    return top_ranked(agg, "avg_product_score", "product_category", top_n).select(
        "rank", "product_category", "avg_product_score", "avg_company_score")


def yearly_trend(clean: DataFrame) -> DataFrame:
    """Clean reviews and their mean star rating per calendar year."""
    return clean.groupBy(F.year("review_date").alias("year")).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("star_rating").alias("avg_rating")
    ).orderBy("year")


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Clean reviews and their mean star rating per calendar month."""
    return clean.groupBy(
        F.year("review_date").alias("year"), F.month("review_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("star_rating").alias("avg_rating")
    ).orderBy("year", "month")


def verified_ratings(clean: DataFrame) -> DataFrame:
    """Review count and mean rating per verified_purchase value as delivered."""
    return clean.groupBy("verified_purchase").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("star_rating").alias("avg_rating")
    ).orderBy("verified_purchase")


def vine_ratings(clean: DataFrame) -> DataFrame:
    """Review count and mean rating per ``vine`` value as delivered (invited vs ordinary reviews)."""
    return clean.groupBy("vine").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("star_rating").alias("avg_rating")
    ).orderBy("vine")


# A review whose sentiment and stars differ by at least this much disagrees.
DISAGREEMENT_STARS = 2.0


def sentiment_rating_gap(scored: DataFrame) -> DataFrame:
    """Per category: mean stars, mean sentiment, mean gap (sentiment - stars) and
    the share of reviews whose text and stars disagree by two stars or more."""
    gap = F.col("sentiment_score") - F.col("star_rating")
    return scored.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("star_rating").alias("avg_rating"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.avg(gap).alias("avg_gap"),
        (F.count_if(F.abs(gap) >= F.lit(DISAGREEMENT_STARS)) / F.count(F.lit(1))).alias(
            "disagreement_share"),
    ).orderBy("product_category")


def prolific_reviewers(clean: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` customers with the most clean reviews, with their products,
    mean rating and share of all clean reviews; ties by customer_id."""
    per_customer = clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.avg("star_rating").alias("avg_rating"),
    )
    total = clean.agg(F.count(F.lit(1))).scalar()
    order = [F.col("review_count").desc(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(top_n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "review_count", "product_count", "avg_rating",
        (F.col("review_count") / total).alias("share"),
    )


def category_sentiment_trend(scored: DataFrame) -> DataFrame:
    """Mean review sentiment per category and calendar year."""
    return scored.groupBy(
        "product_category", F.year("review_date").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("sentiment_score").alias("avg_sentiment"),
    ).orderBy("product_category", "year")


def stage_counts(raw: DataFrame, marketplace: str = "US") -> DataFrame:
    """Raw, standardized, US and clean row counts in one pass over the raw rows.

    Clipping never drops a row, so the clean count needs no fences: a row is
    clean when it has a product id, the marketplace, a valid date and rating.
    """
    has_product = F.col("product_id").isNotNull()
    is_us = has_product & F.coalesce(F.col("marketplace") == F.lit(marketplace), F.lit(False))
    is_clean = (is_us & strict_date("review_date").isNotNull()
                & rating_from_text("star_rating").isNotNull())
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(has_product).alias("standardized_rows"),
        F.count_if(is_us).alias("us_rows"),
        F.count_if(is_clean).alias("clean_rows"),
    )


def stage_funnel(raw: DataFrame, master: DataFrame = None, marketplace: str = "US") -> DataFrame:
    """Row counts at each stage, in one pass over the raw rows.

    With ``master`` (typically the published table, whose row count is read
    from file metadata) its rows are counted. Without it the master count is
    the clean count: the master table joins each clean review to lookups
    keyed one row per key, so it keeps exactly one row per clean review, and
    counting it would cost a full join for a number already known.
    """
    counts = stage_counts(raw, marketplace)
    if master is None:
        master_rows = F.col("clean_rows")
    else:
        master_rows = master.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        "raw_rows", "standardized_rows", "us_rows", "clean_rows",
        master_rows.cast("bigint").alias("master_rows"),
    )


def counted_arrivals(raw: DataFrame, marketplace: str = "US") -> tuple[DataFrame, Observation]:
    """``raw`` unchanged, and counts of its first three stages, taken while the rows are first written."""
    seen = Observation()
    has_product = F.col("product_id").isNotNull()
    return raw.observe(
        seen,
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(has_product).alias("standardized_rows"),
        F.count_if(has_product & F.coalesce(F.col("marketplace") == F.lit(marketplace), F.lit(False))).alias("us_rows"),
    ), seen


def written_funnel(seen: Observation, review_master: DataFrame, master: DataFrame) -> DataFrame:
    """``stage_funnel`` of a finished run, without reading the raw rows again.

    ``seen`` counted them on their way into ``review_master``. The last two
    stages are the rows that both published tables really hold, which file
    metadata tells, so rows that a join loses or doubles show.
    """
    stages = [F.lit(seen.get[name]).cast("bigint").alias(name) for name in ("raw_rows", "standardized_rows", "us_rows")]
    written = [table.agg(F.count(F.lit(1))).scalar().cast("bigint").alias(name)
               for name, table in (("clean_rows", review_master), ("master_rows", master))]
    return master.sparkSession.range(1).select(*stages, *written)


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL.
# ---------------------------------------------------------------------------

def _rank_top_sql(source: str, n: int) -> str:
    return f"""
WITH m AS ({source}),
c AS (SELECT product_category, count(*) AS review_count FROM m GROUP BY product_category)
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, product_category) AS INTEGER) AS rank,
       product_category, review_count
FROM c ORDER BY rank LIMIT {n}
"""


def _histogram_sql(source: str, score: str) -> str:
    return f"""
WITH m AS ({source}),
b AS (
  SELECT least(greatest(CAST(floor(({score} - 1.0) / 0.25 + 4e-9) AS INTEGER), 0), 15) AS b
  FROM m WHERE {score} >= 1.0 - 1e-9 AND {score} <= 5.0 + 1e-9
)
SELECT 1.0 + 0.25 * b AS bin_start, 1.25 + 0.25 * b AS bin_end, count(*) AS review_count
FROM b GROUP BY b ORDER BY b
"""


def _category_trust_sql(source: str, n: int) -> str:
    return f"""
WITH m AS ({source}),
c AS (SELECT product_category, avg(final_product_score) AS avg_product_score,
             avg(final_company_score) AS avg_company_score
      FROM m GROUP BY product_category)
SELECT CAST(row_number() OVER (ORDER BY round(avg_product_score, 9) DESC, product_category) AS INTEGER) AS rank,
       product_category, avg_product_score, avg_company_score
FROM c ORDER BY rank LIMIT {n}
"""


def _rating_distribution_sql(clean_sql: str) -> str:
    return f"""
WITH clean AS ({clean_sql}),
c AS (SELECT star_rating, count(*) AS review_count FROM clean GROUP BY star_rating),
t AS (SELECT *, sum(review_count) OVER () AS total FROM c),
q AS (SELECT *, (review_count * 1000) // total AS q, (review_count * 1000) % total AS r FROM t)
SELECT star_rating, review_count, CAST(total AS BIGINT) AS total,
  (CASE WHEN 2 * r > total THEN q + 1
        WHEN 2 * r = total AND q % 2 = 1 THEN q + 1 ELSE q END) / 10.0 AS percentage
FROM q ORDER BY star_rating
"""


def _trend_sqls(clean_sql: str, scored_sql: str) -> dict:
    return {
        "yearly": f"""
WITH clean AS ({clean_sql})
SELECT CAST(year(review_date) AS INTEGER) AS year, count(*) AS review_count,
       avg(star_rating) AS avg_rating
FROM clean GROUP BY 1 ORDER BY 1
""",
        "monthly": f"""
WITH clean AS ({clean_sql})
SELECT CAST(year(review_date) AS INTEGER) AS year, CAST(month(review_date) AS INTEGER) AS month,
       count(*) AS review_count, avg(star_rating) AS avg_rating
FROM clean GROUP BY 1, 2 ORDER BY 1, 2
""",
        "verified": f"""
WITH clean AS ({clean_sql})
SELECT verified_purchase, count(*) AS review_count, avg(star_rating) AS avg_rating
FROM clean GROUP BY 1 ORDER BY 1
""",
        "category_sentiment": f"""
WITH scored AS ({scored_sql})
SELECT product_category, CAST(year(review_date) AS INTEGER) AS year, count(*) AS review_count,
       avg(sentiment_score) AS avg_sentiment
FROM scored GROUP BY 1, 2 ORDER BY 1, 2
""",
    }



_TRENDS = _trend_sqls(CLEAN_REVIEWS_SQL, LEXICON_SENTIMENT_SQL)

TOP_CATEGORIES_SQL = _rank_top_sql(MASTER_SCORES_SQL, 10)
RATING_DISTRIBUTION_SQL = _rating_distribution_sql(CLEAN_REVIEWS_SQL)
PRODUCT_SCORE_HISTOGRAM_SQL = _histogram_sql(MASTER_SCORES_SQL, "final_product_score")
COMPANY_SCORE_HISTOGRAM_SQL = _histogram_sql(MASTER_SCORES_SQL, "final_company_score")
CATEGORY_TRUST_SCORES_SQL = _category_trust_sql(MASTER_SCORES_SQL, 15)
YEARLY_TREND_SQL = _TRENDS["yearly"]
MONTHLY_TREND_SQL = _TRENDS["monthly"]
VERIFIED_RATINGS_SQL = _TRENDS["verified"]
CATEGORY_SENTIMENT_TREND_SQL = _TRENDS["category_sentiment"]

VINE_RATINGS_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL})
SELECT vine, count(*) AS review_count, avg(star_rating) AS avg_rating
FROM clean GROUP BY 1 ORDER BY 1
"""

PROLIFIC_REVIEWERS_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL}),
c AS (
  SELECT customer_id, count(*) AS review_count, count(DISTINCT product_id) AS product_count,
         avg(star_rating) AS avg_rating
  FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, customer_id) AS INTEGER) AS rank,
       customer_id, review_count, product_count, avg_rating,
       review_count / (SELECT count(*) FROM clean) AS share
FROM c ORDER BY rank LIMIT 20
"""

SENTIMENT_RATING_GAP_SQL = f"""
WITH scored AS ({LEXICON_SENTIMENT_SQL})
SELECT product_category, count(*) AS review_count, avg(star_rating) AS avg_rating,
       avg(sentiment_score) AS avg_sentiment, avg(sentiment_score - star_rating) AS avg_gap,
       count(*) FILTER (WHERE abs(sentiment_score - star_rating) >= 2.0) / count(*) AS disagreement_share
FROM scored GROUP BY 1 ORDER BY 1
"""

STAGE_FUNNEL_SQL = f"""
SELECT count(*) AS raw_rows,
  count(*) FILTER (WHERE product_id IS NOT NULL) AS standardized_rows,
  count(*) FILTER (WHERE product_id IS NOT NULL AND marketplace = 'US') AS us_rows,
  count(*) FILTER (WHERE product_id IS NOT NULL AND marketplace = 'US'
                     AND ({sql_date('review_date')}) IS NOT NULL
                     AND ({sql_rating('star_rating')}) IS NOT NULL) AS clean_rows,
  (SELECT count(*) FROM ({MASTER_SCORES_SQL}) m) AS master_rows
FROM review_rows
"""
