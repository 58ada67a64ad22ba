"""Trust scores: products, parent companies, and the master table.

    trust = rating_weight * mean star rating + sentiment_weight * mean sentiment

Plan shape
----------
Scored reviews are reduced once to one row per (product, parent) pair with
row count, rating sum and sentiment sum, and that rollup is materialized.
Partial aggregation does most of the reduction before the shuffle, so a
product or parent holding a large share of the reviews costs no more than
any other. Product and company
scores are then small aggregates of the pair table, and the master table
is a single join of the reviews with a per-pair lookup (product score and
company score together), salted for hot pairs.

Company scores are weighted by reviews: each review contributes its
product's mean rating, so a company's rating is sum over its pairs of
rows x product mean / rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.lineage import materialize
from starlens.operators.joins import DEFAULT_ROWS_PER_TASK, lookup_join
from starlens.operators.quality import CLEAN_REVIEWS_SQL
from starlens.operators.ranking import top_ranked
from starlens.operators.sentiment import CACHED_SENTIMENT_SQL, LEXICON_SENTIMENT_SQL

RATING_WEIGHT = 0.7
SENTIMENT_WEIGHT = 0.3



def _blend(rating, sentiment, rating_weight, sentiment_weight):
    return F.lit(float(rating_weight)) * rating + F.lit(float(sentiment_weight)) * sentiment


def average_product_rating(clean: DataFrame) -> DataFrame:
    """Each product's mean clean star rating and its number of clean rows."""
    return clean.groupBy("product_id").agg(
        F.avg("star_rating").alias("average_product_rating"),
        F.count(F.lit(1)).alias("review_count"),
    )


def score_rollup(scored: DataFrame, sentiment: str = "sentiment_score") -> DataFrame:
    """Rows, rating sum and sentiment sum per (product_id, product_parent, product_category).

    Every trust table and every score report is an aggregate of this rollup;
    only the master table itself needs the individual reviews.
    """
    return scored.groupBy("product_id", "product_parent", "product_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("star_rating").alias("rating_sum"),
        F.sum(sentiment).alias("sentiment_sum"),
    )


def product_scores_from_pairs(pairs: DataFrame, rating_weight=RATING_WEIGHT,
                              sentiment_weight=SENTIMENT_WEIGHT) -> DataFrame:
    """Product scores from any rollup holding product_id, n, rating_sum, sentiment_sum."""
    agg = pairs.groupBy("product_id").agg(
        F.sum("n").alias("review_count"),
        (F.sum("rating_sum") / F.sum("n")).alias("average_product_rating"),
        (F.sum("sentiment_sum") / F.sum("n")).alias("sentiment_score"),
    )
    return agg.withColumn(
        "final_product_score",
        _blend(F.col("average_product_rating"), F.col("sentiment_score"),
               rating_weight, sentiment_weight),
    )


def company_scores_from_pairs(pairs: DataFrame, products: DataFrame,
                              rating_weight=RATING_WEIGHT,
                              sentiment_weight=SENTIMENT_WEIGHT) -> DataFrame:
    """Company scores: each row weighs in with its product's mean rating."""
    means = products.select("product_id", F.col("average_product_rating").alias("_pm"))
    agg = (
        pairs.join(means, "product_id")
        .groupBy("product_parent")
        .agg(
            F.sum("n").alias("review_count"),
            (F.sum(F.col("n") * F.col("_pm")) / F.sum("n")).alias("average_product_rating"),
            (F.sum("sentiment_sum") / F.sum("n")).alias("sentiment_score"),
        )
    )
    return agg.withColumn(
        "final_company_score",
        _blend(F.col("average_product_rating"), F.col("sentiment_score"),
               rating_weight, sentiment_weight),
    )


class TrustTables:
    """Trust tables and score reports of one scored input.

    The (product, parent, category) rollup is materialized on first use by
    anything that reads it more than once, so no output re-reads (or
    re-scores) the reviews; product scores alone aggregate the reviews
    directly in one pass.
    """

    def __init__(self, scored: DataFrame, rating_weight=RATING_WEIGHT,
                 sentiment_weight=SENTIMENT_WEIGHT, sentiment: str = "sentiment_score",
                 rollup: DataFrame = None):
        self.scored = scored
        self.sentiment = sentiment
        self.weights = (rating_weight, sentiment_weight)
        self._rollup_plan = rollup if rollup is not None else score_rollup(scored, sentiment)
        self._rollup = None
        self._lookup = None

    @classmethod
    def from_rollup(cls, rollup: DataFrame, rating_weight=RATING_WEIGHT,
                    sentiment_weight=SENTIMENT_WEIGHT) -> "TrustTables":
        """Trust tables of a precomputed rollup (product_id, product_parent,
        product_category, n, rating_sum, sentiment_sum); everything but the
        row-level master table is available."""
        return cls(None, rating_weight, sentiment_weight, rollup=rollup)

    @property
    def rollup(self) -> DataFrame:
        if self._rollup is None:
            self._rollup = materialize(self._rollup_plan)
        return self._rollup

    @property
    def pairs(self) -> DataFrame:
        """Rows and sums per (product, parent)."""
        return self.rollup.groupBy("product_id", "product_parent").agg(
            F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum"),
            F.sum("sentiment_sum").alias("sentiment_sum"),
        )

    @property
    def products(self) -> DataFrame:
        source = self._rollup if self._rollup is not None else self._rollup_plan
        return product_scores_from_pairs(source, *self.weights)

    @property
    def companies(self) -> DataFrame:
        rollup = self.rollup
        return company_scores_from_pairs(rollup, product_scores_from_pairs(rollup, *self.weights),
                                         *self.weights)

    def product_scores(self) -> DataFrame:
        return self.products.select("product_id", "average_product_rating",
                                    "sentiment_score", "final_product_score")

    def company_scores(self) -> DataFrame:
        return self.companies.select("product_parent", "average_product_rating",
                                     "sentiment_score", "final_company_score")

    def parent_scores_by_product(self) -> DataFrame:
        """Each parent's mean score over its products, beside the score weighted by reviews.

        ``top_product_share`` is the share of the parent's reviews that belong to
        its most reviewed product. NULL parents form one group.
        """
        by_parent = self.pairs.join(self.products.select("product_id", "final_product_score"), "product_id").groupBy(
            F.col("product_parent").alias("parent")).agg(
            F.count("*").alias("product_count"), F.avg("final_product_score").alias("average_product_score"),
            (F.max("n") / F.sum("n")).alias("top_product_share"))
        companies = self.companies.select("product_parent", "final_company_score")
        return by_parent.join(companies, F.col("parent").eqNullSafe(F.col("product_parent"))).select(
            "product_parent", "product_count", "average_product_score", "final_company_score", "top_product_share")

    def pair_lookup(self) -> DataFrame:
        """Per (product, parent): product mean rating and score, company score, row count.

        Computed once; the join with the reviews and its list of hot keys both read it.

        A NULL parent gets no company score, although company scores hold a
        NULL-parent group: a review without a parent has no company.
        """
        if self._lookup is None:
            companies = self.companies.where(F.col("product_parent").isNotNull()).select(
                "product_parent", "final_company_score"
            )
            products = self.products.select("product_id", "average_product_rating",
                                            "final_product_score")
            self._lookup = materialize(
                self.pairs.select("product_id", "product_parent", "n")
                .join(products, "product_id")
                .join(companies, "product_parent", "left")
            )
        return self._lookup

    def reviews_with_scores(self, columns: list[str], rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
        """``columns`` of every scored review (product and parent among them), with
        its product's mean rating and the product and company scores."""
        if self.scored is None:
            raise ValueError("the master table needs the scored reviews, not only their rollup")
        return lookup_join(
            self.scored.select(*columns),
            self.pair_lookup(),
            ["product_id", "product_parent"],
            key_counts="n",
            null_safe_keys=["product_parent"],
            rows_per_task=rows_per_task,
        )

    def master_scores(self, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
        """One row per scored review with its product and company scores."""
        sentiment = self.sentiment
        return self.reviews_with_scores(
            ["product_id", "product_parent", "product_title", "product_category", sentiment], rows_per_task
        ).select(
            "product_id", "product_parent", "product_title", "product_category",
            "average_product_rating", F.col(sentiment).alias("sentiment_score"),
            "final_product_score", "final_company_score",
        )

    def row_count(self) -> DataFrame:
        """One row, one column: the number of scored (and master) rows."""
        return self.rollup.agg(F.sum("n").cast("bigint").alias("rows"))

    def category_counts(self) -> DataFrame:
        """Master rows per category, from the rollup."""
        return self.rollup.groupBy("product_category").agg(F.sum("n").alias("n"))

    def scored_rollup(self) -> DataFrame:
        """The rollup with each group's product score and company score (NULL for
        a NULL parent): the master table, collapsed to one row per group with its
        row count ``n``. Score reports aggregate this instead of the master rows."""
        companies = self.companies.where(F.col("product_parent").isNotNull()).select(
            "product_parent", "final_company_score"
        )
        products = self.products.select("product_id", "final_product_score")
        return (
            self.rollup.select("product_id", "product_parent", "product_category", "n")
            .join(products, "product_id")
            .join(companies, "product_parent", "left")
        )


def product_scores(scored: DataFrame, rating_weight=RATING_WEIGHT,
                   sentiment_weight=SENTIMENT_WEIGHT) -> DataFrame:
    """One row per product: mean rating, mean sentiment, blended trust score."""
    return TrustTables(scored, rating_weight, sentiment_weight).product_scores()


def company_scores(scored: DataFrame, rating_weight=RATING_WEIGHT,
                   sentiment_weight=SENTIMENT_WEIGHT) -> DataFrame:
    """One row per parent company (NULL parents form one group), weighted by reviews."""
    return TrustTables(scored, rating_weight, sentiment_weight).company_scores()


def product_trust_history(scored: DataFrame, rating_weight=RATING_WEIGHT,
                          sentiment_weight=SENTIMENT_WEIGHT) -> DataFrame:
    """Each product's trust score at the end of every month in which it was reviewed.

    Reviews are summed per product and month first, so the running totals pass
    over months, not reviews.
    """
    months = scored.groupBy("product_id", F.trunc("review_date", "month").alias("month")).agg(
        F.count("*").alias("month_reviews"), F.sum("star_rating").alias("ratings"),
        F.sum("sentiment_score").alias("sentiments"))
    so_far = (Window.partitionBy("product_id").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    count = F.sum("month_reviews").over(so_far)
    running = months.select(
        "product_id", "month", "month_reviews", count.alias("review_count"),
        (F.sum("ratings").over(so_far) / count).alias("average_product_rating"),
        (F.sum("sentiments").over(so_far) / count).alias("sentiment_score"))
    return running.withColumn("final_product_score", F.lit(rating_weight) * F.col("average_product_rating")
                              + F.lit(sentiment_weight) * F.col("sentiment_score"))


def product_trust_cards(scored: DataFrame, rating_weight=RATING_WEIGHT, sentiment_weight=SENTIMENT_WEIGHT) -> DataFrame:
    """One row for each product as a shopper looks it up.

    Title, category and parent are the most frequent of the product's reviews, of
    equally frequent ones the smallest. ``star_counts`` has its reviews with 1 to 5
    stars, ``score_error`` the standard error of its score, NULL for a single review.
    """
    shown = ["product_title", "product_category", "product_parent"]
    values = scored.select("product_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in shown])))
    counted = values.where(F.col("value").isNotNull()).groupBy("product_id", "name", "value").agg(
        (-F.count("*")).alias("rarity"))
    named = counted.groupBy("product_id").agg(*[
        F.min(F.when(F.col("name") == name, F.struct("rarity", "value")))["value"].alias(name) for name in shown])

    blended = _blend(F.col("star_rating"), F.col("sentiment_score"), rating_weight, sentiment_weight)
    error = F.try_divide(F.stddev_samp(blended), F.sqrt(F.count("*")))
    scores = scored.groupBy("product_id").agg(
        F.array(*[F.count_if(F.col("star_rating") == stars) for stars in range(1, 6)]).alias("star_counts"),
        F.avg("star_rating").alias("average_product_rating"), F.avg("sentiment_score").alias("sentiment_score"),
        F.when(F.count("*") > 1, F.when(error < 1e-6, 0.0).otherwise(error)).alias("score_error"))
    companies = company_scores(scored, rating_weight, sentiment_weight).where(F.col("product_parent").isNotNull())
    return scores.join(named, "product_id", "left").join(
        companies.select("product_parent", "final_company_score"), "product_parent", "left").select(
        "product_id", *shown, "star_counts", "average_product_rating", "sentiment_score",
        _blend(F.col("average_product_rating"), F.col("sentiment_score"), rating_weight, sentiment_weight)
        .alias("final_product_score"), "score_error", "final_company_score")


def reviewer_influence(scored: DataFrame, rating_weight=RATING_WEIGHT, sentiment_weight=SENTIMENT_WEIGHT,
                       rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """For each product the customer without whose reviews its score would change most.

    Customers who wrote all reviews of a product cannot be left out, nor can reviews
    without a customer. Changes within 1e-9 of the greatest are ties, which the
    smallest customer id wins. Reviews are summed per product and customer first.
    """
    def score(ratings, sentiments, count):
        return _blend(ratings / count, sentiments / count, rating_weight, sentiment_weight)

    by_customer = materialize(scored.groupBy("product_id", "customer_id").agg(
        F.count("*").alias("customer_reviews"), F.sum("star_rating").alias("ratings"),
        F.sum("sentiment_score").alias("sentiments")))
    totals = by_customer.groupBy("product_id").agg(
        F.count("*").alias("customers"), F.sum("customer_reviews").alias("review_count"),
        F.sum("ratings").alias("all_ratings"), F.sum("sentiments").alias("all_sentiments"))
    others = F.col("review_count") - F.col("customer_reviews")
    without = lookup_join(by_customer, totals, ["product_id"], key_counts="customers", rows_per_task=rows_per_task).where(
        F.col("customer_id").isNotNull() & (others > 0)).select(
        "product_id", "customer_id", "customer_reviews", "review_count",
        score(F.col("all_ratings"), F.col("all_sentiments"), F.col("review_count")).alias("final_product_score"),
        score(F.col("all_ratings") - F.col("ratings"), F.col("all_sentiments") - F.col("sentiments"), others)
        .alias("score_without"))
    without = materialize(without.withColumn("change", F.abs(F.col("final_product_score") - F.col("score_without"))))
    greatest = without.groupBy("product_id").agg(F.max("change").alias("greatest"), F.count("*").alias("customers"))
    tied = lookup_join(without, greatest, ["product_id"], key_counts="customers", rows_per_task=rows_per_task).where(
        F.col("change") >= F.col("greatest") - 1e-9)
    columns = ["customer_id", "customer_reviews", "review_count", "final_product_score", "score_without"]
    return tied.groupBy("product_id").agg(F.min(F.struct(*columns)).alias("most")).select("product_id", "most.*")


def master_scores(scored: DataFrame, rating_weight=RATING_WEIGHT,
                  sentiment_weight=SENTIMENT_WEIGHT,
                  rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Every scored review with its product's and its parent's trust scores."""
    return TrustTables(scored, rating_weight, sentiment_weight).master_scores(rows_per_task)


def master_from_tables(scored: DataFrame, products: DataFrame, companies: DataFrame,
                       rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """``master_scores`` from product and company scores that are there already."""
    pairs = scored.groupBy("product_id", "product_parent").agg(F.count("*").alias("n"))
    lookup = pairs.join(products.select("product_id", "average_product_rating", "final_product_score"), "product_id").join(
        companies.where(F.col("product_parent").isNotNull()).select("product_parent", "final_company_score"),
        "product_parent", "left")
    columns = ["product_id", "product_parent", "product_title", "product_category", "sentiment_score"]
    return lookup_join(scored.select(*columns), materialize(lookup), ["product_id", "product_parent"], key_counts="n",
                       null_safe_keys=["product_parent"], rows_per_task=rows_per_task).select(
        *columns[:4], "average_product_rating", "sentiment_score", "final_product_score", "final_company_score")


def top_trusted_products(products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest trust score."""
    return top_ranked(products, "final_product_score", "product_id", n).select(
        "rank", "product_id", "final_product_score", "average_product_rating", "sentiment_score"
    )


def top_trusted_companies(companies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` parent companies with the highest trust score; the NULL group is left out."""
    named = companies.where(F.col("product_parent").isNotNull())
    return top_ranked(named, "final_company_score", "product_parent", n).select(
        "rank", "product_parent", "final_company_score", "average_product_rating",
        "sentiment_score"
    )


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL, over word-list sentiment or cached sentiment.
# ---------------------------------------------------------------------------


def average_rating_sql(clean_sql: str) -> str:
    return f"""
WITH clean AS ({clean_sql})
SELECT product_id, avg(star_rating) AS average_product_rating, count(*) AS review_count
FROM clean GROUP BY product_id
"""


def product_scores_sql(scored_sql: str, w_r: float = RATING_WEIGHT,
                       w_s: float = SENTIMENT_WEIGHT) -> str:
    return f"""
WITH scored AS ({scored_sql})
SELECT product_id, avg(star_rating) AS average_product_rating,
       avg(sentiment_score) AS sentiment_score,
       CAST({w_r!r} AS DOUBLE) * avg(star_rating)
         + CAST({w_s!r} AS DOUBLE) * avg(sentiment_score) AS final_product_score
FROM scored GROUP BY product_id
"""


def company_scores_sql(scored_sql: str, w_r: float = RATING_WEIGHT,
                       w_s: float = SENTIMENT_WEIGHT) -> str:
    return f"""
WITH scored AS ({scored_sql}),
pm AS (SELECT product_id, avg(star_rating) AS pm FROM scored GROUP BY product_id)
SELECT product_parent, avg(pm) AS average_product_rating,
       avg(sentiment_score) AS sentiment_score,
       CAST({w_r!r} AS DOUBLE) * avg(pm)
         + CAST({w_s!r} AS DOUBLE) * avg(sentiment_score) AS final_company_score
FROM scored JOIN pm USING (product_id) GROUP BY product_parent
"""


def master_scores_sql(scored_sql: str) -> str:
    return f"""
WITH scored AS ({scored_sql}),
p AS ({product_scores_sql(scored_sql)}),
c AS ({company_scores_sql(scored_sql)})
SELECT s.product_id, s.product_parent, s.product_title, s.product_category,
       p.average_product_rating, s.sentiment_score, p.final_product_score,
       c.final_company_score
FROM scored s
LEFT JOIN p ON s.product_id = p.product_id
LEFT JOIN c ON s.product_parent = c.product_parent
"""


def top_products_sql(scored_sql: str, n: int = 10) -> str:
    return f"""
WITH p AS ({product_scores_sql(scored_sql)})
SELECT CAST(row_number() OVER (ORDER BY round(final_product_score, 9) DESC, product_id) AS INTEGER) AS rank,
       product_id, final_product_score, average_product_rating, sentiment_score
FROM p ORDER BY rank LIMIT {n}
"""


def top_companies_sql(scored_sql: str, n: int = 10) -> str:
    return f"""
WITH c AS ({company_scores_sql(scored_sql)})
SELECT CAST(row_number() OVER (ORDER BY round(final_company_score, 9) DESC, product_parent) AS INTEGER) AS rank,
       product_parent, final_company_score, average_product_rating, sentiment_score
FROM c WHERE product_parent IS NOT NULL ORDER BY rank LIMIT {n}
"""



AVERAGE_PRODUCT_RATING_SQL = average_rating_sql(CLEAN_REVIEWS_SQL)
PRODUCT_SCORES_SQL = product_scores_sql(LEXICON_SENTIMENT_SQL)
PRODUCT_SCORES_EVEN_WEIGHTS_SQL = product_scores_sql(LEXICON_SENTIMENT_SQL, 0.5, 0.5)
COMPANY_SCORES_SQL = company_scores_sql(LEXICON_SENTIMENT_SQL)
MASTER_SCORES_SQL = master_scores_sql(LEXICON_SENTIMENT_SQL)
TOP_TRUSTED_PRODUCTS_SQL = top_products_sql(LEXICON_SENTIMENT_SQL)
TOP_TRUSTED_COMPANIES_SQL = top_companies_sql(LEXICON_SENTIMENT_SQL)
CACHED_PRODUCT_SCORES_SQL = product_scores_sql(CACHED_SENTIMENT_SQL)
CACHED_COMPANY_SCORES_SQL = company_scores_sql(CACHED_SENTIMENT_SQL)
CACHED_MASTER_SCORES_SQL = master_scores_sql(CACHED_SENTIMENT_SQL)

PUBLISHED_TABLE_COUNTS_SQL = f"""
SELECT 'review_master' AS table_name, (SELECT count(*) FROM ({CLEAN_REVIEWS_SQL}) t) AS row_count
UNION ALL SELECT 'product_scores', (SELECT count(*) FROM ({PRODUCT_SCORES_SQL}) t)
UNION ALL SELECT 'parent_scores', (SELECT count(*) FROM ({COMPANY_SCORES_SQL}) t)
UNION ALL SELECT 'master_trust_score', (SELECT count(*) FROM ({MASTER_SCORES_SQL}) t)
"""

PRODUCT_TRUST_CARDS_SQL = f"""
WITH scored AS ({LEXICON_SENTIMENT_SQL}),
named AS (
  UNPIVOT (SELECT product_id, product_title, product_category, product_parent FROM scored)
  ON product_title, product_category, product_parent INTO NAME name VALUE value),
ranked AS (
  SELECT product_id, name, value, row_number() OVER (PARTITION BY product_id, name ORDER BY count(*) DESC, value) AS place
  FROM named GROUP BY product_id, name, value),
shown AS (
  SELECT product_id, max(value) FILTER (name = 'product_title') AS product_title,
         max(value) FILTER (name = 'product_category') AS product_category,
         max(value) FILTER (name = 'product_parent') AS product_parent
  FROM ranked WHERE place = 1 GROUP BY product_id),
spread AS (
  SELECT product_id, [count(*) FILTER (star_rating = 1), count(*) FILTER (star_rating = 2), count(*) FILTER (star_rating = 3),
                      count(*) FILTER (star_rating = 4), count(*) FILTER (star_rating = 5)] AS star_counts,
         stddev_samp(0.7::DOUBLE * star_rating + 0.3::DOUBLE * sentiment_score) / sqrt(count(*)) AS error
  FROM scored GROUP BY product_id)
SELECT p.product_id, product_title, product_category, shown.product_parent, star_counts, p.average_product_rating,
       p.sentiment_score, final_product_score, CASE WHEN error < 0.000001 THEN 0.0 ELSE error END AS score_error,
       final_company_score
FROM ({PRODUCT_SCORES_SQL}) p JOIN spread USING (product_id) LEFT JOIN shown USING (product_id)
LEFT JOIN ({COMPANY_SCORES_SQL}) c ON c.product_parent = shown.product_parent
"""

REVIEWER_INFLUENCE_SQL = f"""
WITH scored AS ({LEXICON_SENTIMENT_SQL}),
products AS (SELECT product_id, count(*) AS n, sum(star_rating) AS r, sum(sentiment_score) AS s FROM scored GROUP BY 1),
customers AS (
  SELECT product_id, customer_id, count(*) AS cn, sum(star_rating) AS cr, sum(sentiment_score) AS cs
  FROM scored WHERE customer_id IS NOT NULL GROUP BY 1, 2),
without AS (
  SELECT product_id, customer_id, cn AS customer_reviews, n AS review_count,
         0.7::DOUBLE * r / n + 0.3::DOUBLE * s / n AS final_product_score,
         0.7::DOUBLE * (r - cr) / (n - cn) + 0.3::DOUBLE * (s - cs) / (n - cn) AS score_without
  FROM customers JOIN products USING (product_id) WHERE n > cn),
ranked AS (
  SELECT *, max(abs(final_product_score - score_without)) OVER (PARTITION BY product_id) AS greatest FROM without),
tied AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY customer_id) AS place
  FROM ranked WHERE abs(final_product_score - score_without) >= greatest - 1e-9)
SELECT * EXCLUDE (greatest, place) FROM tied WHERE place = 1
"""
