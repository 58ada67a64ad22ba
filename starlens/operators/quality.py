"""Quality checks: marketplace filter, vote outlier fences, clipping, row drops.

Fences are computed over the US rows *before* the date and rating filters,
so rows later dropped for a bad date still shape the fences.

Scale notes
-----------
* Exact quartiles come from a value -> count aggregate (map-side combined,
  shuffled by value), then a running count over the distinct values of each
  vote column. The window sees one row per distinct vote count, which is
  bounded by the largest vote count, not by the number of reviews.
* The fences reach the row-level projection as one scalar subquery (a map
  from column name to fence), which Spark runs once and ships to every task
  as a literal; the plan stays lazy and needs no join with the rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.parsing import rating_from_text, strict_date
from starlens.operators.standardize import STANDARDIZED_REVIEWS_SQL, sql_date, sql_rating
from starlens.schema import REVIEW_COLUMNS

VOTE_COLUMNS = ("helpful_votes", "total_votes")

# Rank accuracy of the approximate quartiles: relative rank error 1/10000.
APPROX_ACCURACY = 10000


def us_rows(std: DataFrame, marketplace: str = "US") -> DataFrame:
    """Standardized rows of one marketplace: the population of the fences."""
    return std.where(F.col("marketplace") == F.lit(marketplace))


def _vote_values(rows: DataFrame, columns) -> DataFrame:
    """(column_name, value) for every non-NULL value of the vote columns."""
    stacked = rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("int").alias("value"))
                      for c in columns])
        ).alias("v")
    ).select("v.column_name", "v.value")
    return stacked.where(F.col("value").isNotNull())


def _with_all_columns(spark, stats: DataFrame, columns) -> DataFrame:
    """One row per vote column, even when a column has no values at all."""
    names = spark.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")
    )
    return names.join(stats, "column_name", "left")


def vote_fences(us: DataFrame, columns=VOTE_COLUMNS, multiplier: float = 1.5) -> DataFrame:
    """Exact upper fence q3 + multiplier * (q3 - q1) of each vote column.

    q1 and q3 are data values at positions ceil(0.25 N) and ceil(0.75 N) of
    the N non-NULL values in ascending order (no interpolation).
    Columns: column_name, values, q1, q3, fence.
    """
    counts = _vote_values(us, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    by_col = Window.partitionBy("column_name")
    running = counts.select(
        "column_name",
        "value",
        F.sum("n").over(by_col.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum("n").over(by_col).alias("total"),
    )
    stats = running.groupBy("column_name").agg(
        F.first("total").alias("values"),
        F.min(F.when(F.col("upto") >= F.ceil(F.col("total") * 0.25), F.col("value"))).alias("q1"),
        F.min(F.when(F.col("upto") >= F.ceil(F.col("total") * 0.75), F.col("value"))).alias("q3"),
    )
    return _fence_rows(us.sparkSession, stats, columns, multiplier)


def vote_fences_approx(us: DataFrame, columns=VOTE_COLUMNS, multiplier: float = 1.5,
                       accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Fences from approximate quartiles (rank error about N / accuracy).

    One pass with mergeable quantile sketches; cheaper than the exact fences
    when vote columns have very many distinct values.
    """
    stats = _vote_values(us, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("q"),
    ).select("column_name", "values",
             F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    return _fence_rows(us.sparkSession, stats, columns, multiplier)


def _fence_rows(spark, stats: DataFrame, columns, multiplier: float) -> DataFrame:
    q1, q3 = F.col("q1").cast("int"), F.col("q3").cast("int")
    # In doubles: q3 - q1 can exceed the integer range for extreme vote values.
    spread = q3.cast("double") - q1.cast("double")
    return _with_all_columns(spark, stats, columns).select(
        "column_name",
        F.coalesce(F.col("values"), F.lit(0)).cast("bigint").alias("values"),
        q1.alias("q1"),
        q3.alias("q3"),
        (q3.cast("double") + F.lit(float(multiplier)) * spread).alias("fence"),
    )


def clip_at_fences(rows: DataFrame, fences: DataFrame, columns=VOTE_COLUMNS) -> DataFrame:
    """Clip each vote column at its fence; values become doubles, NULL stays NULL.

    There is no lower fence. The fences travel as a single scalar subquery.
    """
    fence_map = fences.agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "fence")))
    ).scalar()
    clipped = {}
    for c in columns:
        fence = fence_map[F.lit(c)]
        value = F.col(c).cast("double")
        clipped[c] = F.when(value > fence, fence).otherwise(value)
    return rows.withColumns(clipped)


def clip_votes(std: DataFrame, marketplace: str = "US", multiplier: float = 1.5,
               exact: bool = True) -> DataFrame:
    """US rows with both vote columns clipped at their fences; review_id beside them."""
    us = us_rows(std, marketplace)
    fences = (vote_fences if exact else vote_fences_approx)(us, multiplier=multiplier)
    return clip_at_fences(us, fences).select("review_id", *VOTE_COLUMNS)


def clean_reviews(std: DataFrame, marketplace: str = "US", multiplier: float = 1.5,
                  exact: bool = True, population: DataFrame = None) -> DataFrame:
    """The review_master content: US rows, votes clipped, valid date and rating only.

    Fences are computed over the US rows before the date and rating filters,
    or over those of ``population`` where the rows themselves may be read only once.
    Columns are those of the standardized input, votes as doubles.
    """
    us = us_rows(std if population is None else population, marketplace)
    fences = (vote_fences if exact else vote_fences_approx)(us, multiplier=multiplier)
    return (
        clip_at_fences(us_rows(std, marketplace), fences)
        .where(F.col("review_date").isNotNull() & F.col("star_rating").isNotNull())
    )


def reject_reason(marketplace: str = "US"):
    """First reason a raw review record does not reach the clean table, else NULL."""
    return (
        F.when(F.col("product_id").isNull(), F.lit("no_product_id"))
        .when(~F.coalesce(F.col("marketplace") == F.lit(marketplace), F.lit(False)),
              F.lit("not_us"))
        .when(strict_date("review_date").isNull(), F.lit("bad_date"))
        .when(rating_from_text("star_rating").isNull(), F.lit("bad_rating"))
    )


def reject_quarantine(raw: DataFrame, marketplace: str = "US") -> DataFrame:
    """Every raw record the job drops, unchanged, with the first reason it fails.

    Clipping never drops a row, so these rows and the clean rows partition
    the raw table; the check needs no fences and is a single narrow pass.
    """
    return raw.select(*REVIEW_COLUMNS, reject_reason(marketplace).alias("reason")).where(
        F.col("reason").isNotNull()
    )


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL.
# ---------------------------------------------------------------------------

US_ROWS_SQL = f"SELECT * FROM ({STANDARDIZED_REVIEWS_SQL}) std WHERE marketplace = 'US'"


def _fences_sql(us_sql: str) -> str:
    return f"""
WITH us AS ({us_sql}),
v AS (
  SELECT 'helpful_votes' AS column_name, helpful_votes AS value FROM us
  UNION ALL SELECT 'total_votes', total_votes FROM us
),
r AS (
  SELECT column_name, value,
         row_number() OVER (PARTITION BY column_name ORDER BY value) AS pos,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM v WHERE value IS NOT NULL
),
q AS (
  SELECT column_name, max(n) AS n,
         max(value) FILTER (WHERE pos = ceil(n * 0.25)) AS q1,
         max(value) FILTER (WHERE pos = ceil(n * 0.75)) AS q3
  FROM r GROUP BY column_name
),
names AS (SELECT * FROM (VALUES ('helpful_votes'), ('total_votes')) t(column_name))
SELECT names.column_name, CAST(coalesce(q.n, 0) AS BIGINT) AS "values",
       CAST(q1 AS INTEGER) AS q1, CAST(q3 AS INTEGER) AS q3,
       CAST(q3 AS DOUBLE) + 1.5 * (CAST(q3 AS DOUBLE) - CAST(q1 AS DOUBLE)) AS fence
FROM names LEFT JOIN q USING (column_name)
"""


VOTE_FENCES_SQL = _fences_sql(US_ROWS_SQL)

CLIPPED_VOTES_SQL = f"""
WITH us AS ({US_ROWS_SQL}),
f AS ({VOTE_FENCES_SQL}),
fh AS (SELECT fence FROM f WHERE column_name = 'helpful_votes'),
ft AS (SELECT fence FROM f WHERE column_name = 'total_votes')
SELECT review_id,
  CASE WHEN helpful_votes > (SELECT fence FROM fh) THEN (SELECT fence FROM fh)
       ELSE CAST(helpful_votes AS DOUBLE) END AS helpful_votes,
  CASE WHEN total_votes > (SELECT fence FROM ft) THEN (SELECT fence FROM ft)
       ELSE CAST(total_votes AS DOUBLE) END AS total_votes
FROM us
"""

def clean_reviews_sql(std_sql: str) -> str:
    """DuckDB text of the quality checks over any standardized source (extra columns kept)."""
    us_sql = f"SELECT * FROM ({std_sql}) std WHERE marketplace = 'US'"
    return f"""
WITH us AS ({us_sql}),
f AS ({_fences_sql(us_sql)}),
fh AS (SELECT fence FROM f WHERE column_name = 'helpful_votes'),
ft AS (SELECT fence FROM f WHERE column_name = 'total_votes')
SELECT * REPLACE (
  CASE WHEN helpful_votes > (SELECT fence FROM fh) THEN (SELECT fence FROM fh)
       ELSE CAST(helpful_votes AS DOUBLE) END AS helpful_votes,
  CASE WHEN total_votes > (SELECT fence FROM ft) THEN (SELECT fence FROM ft)
       ELSE CAST(total_votes AS DOUBLE) END AS total_votes)
FROM us
WHERE review_date IS NOT NULL AND star_rating IS NOT NULL
"""


CLEAN_REVIEWS_SQL = clean_reviews_sql(STANDARDIZED_REVIEWS_SQL)

REJECTED_REVIEWS_SQL = f"""
WITH r AS (
  SELECT *,
    CASE WHEN product_id IS NULL THEN 'no_product_id'
         WHEN marketplace IS NULL OR marketplace <> 'US' THEN 'not_us'
         WHEN ({sql_date('review_date')}) IS NULL THEN 'bad_date'
         WHEN ({sql_rating('star_rating')}) IS NULL THEN 'bad_rating'
    END AS reason
  FROM review_rows
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
