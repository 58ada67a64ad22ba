"""Sentiment of review texts: preparation, the word-list scorer and the scorer cache.

Every backend maps a prepared text to five class logits (1..5 stars); the
score is the softmax-weighted mean of 1..5 (``expected_stars``). Empty
texts score the neutral 3.0 without inference.

* ``lexicon_sentiment`` is the offline scorer. It runs entirely as Spark
  expressions: words are runs of Unicode letters of the lower-cased text,
  d = positive hits - negative hits, and logit_k = d * (k - 3) / 2.
* The ``*_logits`` operators read the cache of an earlier model run
  (``review_logits``) so reruns reuse inference instead of repeating it.
* Model inference itself is in ``starlens.operators.inference``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.sentiment import (
    MAX_TEXT_CHARS,
    NEUTRAL_SCORE,
    expected_stars,
    lexicon_logits,
    prepared_text,
)
from starlens.lineage import materialize
from starlens.operators.joins import hot_keys_from_counts, lookup_join
from starlens.operators.quality import CLEAN_REVIEWS_SQL

# A word is a maximal run of Unicode letters.
WORD_PATTERN = r"\p{L}+"

# A regex that matches nothing.
_NO_MATCH = "(?!)"

# The letter beyond the basic plane makes the lookbehind read whole code points;
# without it, half of such a letter does not count as one.
_NO_LETTER_BEFORE = "(?<![\\p{L}\U00020000])"


def sentiment_input(clean: DataFrame, max_chars: int = MAX_TEXT_CHARS) -> DataFrame:
    """Text each clean review hands to a scorer, with its length and status."""
    text = prepared_text("review_body", max_chars)
    return clean.select(
        "review_id",
        text.alias("sentiment_text"),
        F.char_length(text).alias("text_chars"),
        F.when(text.isNull(), F.lit("empty")).otherwise(F.lit("text")).alias("status"),
    )


def term_weights(terms: DataFrame) -> DataFrame:
    """Net weight of each distinct term: +1 if listed positive, -1 if negative.

    A term listed twice or under several languages still counts once; a term
    listed with both polarities adds one to each count and nets to zero.
    """
    w = terms.groupBy("term").agg(
        (F.max(F.when(F.col("polarity") == 1, 1).otherwise(0))
         - F.max(F.when(F.col("polarity") == -1, 1).otherwise(0))).alias("weight")
    )
    return w.where(F.col("weight") != 0)


def _words(text):
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def _with_score_from_hits(df: DataFrame, text, net_hits, output: str) -> DataFrame:
    """Add ``output`` from a net hit count, one column at a time so that each
    intermediate value is computed once per row rather than inlined into
    every place that uses it."""
    return (
        df.withColumn("_hits", net_hits)
        .withColumn("_logits", lexicon_logits(F.col("_hits")))
        .withColumn(output, F.when(text.isNull(), F.lit(NEUTRAL_SCORE))
                    .otherwise(expected_stars(F.col("_logits"))))
        .drop("_hits", "_logits")
    )


def lexicon_sentiment(clean: DataFrame, terms: DataFrame, max_chars: int = MAX_TEXT_CHARS,
                      output: str = "sentiment_score", by_join: bool = False) -> DataFrame:
    """Clean rows plus a word-list sentiment score in [1, 5]; every row kept.

    Each polarity becomes one pattern that matches a whole word from the list;
    hits are counted by code-generated regex matching. The patterns are built by
    scalar subqueries over the word list, so nothing passes through the driver
    and no review is shuffled. For lists of many thousands of words, where one
    pattern gets slow, ``by_join`` splits the texts into words and joins them
    with the list. Scores are the same either way.
    """
    weights = term_weights(terms)
    text = prepared_text("review_body", max_chars)
    if by_join:
        return _lexicon_by_join(clean, weights, text, output)
    lowered = F.lower(text)
    hits = (F.size(F.regexp_extract_all(lowered, _polarity_pattern(weights, 1), 0))
            - F.size(F.regexp_extract_all(lowered, _polarity_pattern(weights, -1), 0)))
    return _with_score_from_hits(clean, text, F.coalesce(hits, F.lit(0)), output)


def _polarity_pattern(weights: DataFrame, polarity: int):
    """Scalar subquery: a regex matching any listed word of one polarity as a whole word.

    Only terms made of letters can equal a word, so only those enter the
    pattern; with none, the pattern matches nothing.
    """
    listed = weights.where(
        (F.col("weight") == polarity) & F.col("term").rlike(r"^\p{L}+\z")
    )
    return listed.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit(_NO_MATCH)).otherwise(
            F.concat(F.lit(_NO_LETTER_BEFORE + "(?:"),
                     F.array_join(F.collect_list("term"), "|"),
                     F.lit(r")(?!\p{L})"))
        )
    ).scalar()


def _lexicon_by_join(clean: DataFrame, weights: DataFrame, text, output: str) -> DataFrame:
    """Word-list scoring for lists too large to ship: explode, join, sum, join back.

    Row ids must be stable across the two uses of the rows, so the rows are
    materialized first.
    """
    rows = materialize(clean.withColumn("_row", F.monotonically_increasing_id()))
    hits = (
        rows.select("_row", F.explode(_words(text)).alias("term"))
        .join(weights, "term")
        .groupBy("_row")
        .agg(F.sum("weight").alias("_hits"))
    )
    joined = rows.join(hits.withColumnRenamed("_hits", "_found"), "_row", "left")
    net = F.coalesce(F.col("_found"), F.lit(0))
    return _with_score_from_hits(joined, text, net, output).drop("_row", "_found")


# ---------------------------------------------------------------------------
# The scorer cache: one row per scoring of a review text.
# ---------------------------------------------------------------------------


def logits_expected_stars(logits: DataFrame) -> DataFrame:
    """Expected stars of each cached scoring; NULL for invalid logits."""
    return logits.select("review_id", "run_id", "scored_at",
                         expected_stars("logits").alias("expected_stars"))


def logits_with_fallback(logits: DataFrame) -> DataFrame:
    """A usable score for every cached scoring: expected stars, or 3.0 with status error."""
    stars = expected_stars("logits")
    return logits.select(
        "review_id", "run_id", "scored_at",
        F.coalesce(stars, F.lit(NEUTRAL_SCORE)).alias("sentiment_score"),
        F.when(stars.isNull(), F.lit("error")).otherwise(F.lit("scored")).alias("status"),
    )


def sentiment_from_logits(rows: DataFrame, logits: str, text: str = "review_body",
                          output: str = "sentiment_score", status_output: str = "sentiment_status") -> DataFrame:
    """Rows plus score and status: 3.0 and ``empty`` without a text, 3.0 and
    ``error`` where the logits are missing or invalid, else expected stars and ``scored``."""
    stars, no_text = F.col("_stars"), prepared_text(text, None).isNull()
    return rows.withColumn("_stars", expected_stars(logits)).withColumns({
        output: F.when(no_text, F.lit(NEUTRAL_SCORE)).otherwise(F.coalesce(stars, F.lit(NEUTRAL_SCORE))),
        status_output: F.when(no_text, F.lit("empty")).when(stars.isNull(), F.lit("error")).otherwise(F.lit("scored")),
    }).drop("_stars")


def latest_logits(logits: DataFrame) -> DataFrame:
    """One current score per review id: latest scored_at, then greatest run_id,
    then smallest score.

    A grouped ``max`` over an ordering struct, so partial aggregation merges
    re-scorings and repeated rows before the shuffle; a review scored very
    often does not load one task.
    """
    scored = logits_with_fallback(logits)
    best = scored.groupBy("review_id").agg(
        F.max(F.struct(
            F.col("scored_at"), F.col("run_id"),
            (-F.col("sentiment_score")).alias("neg_score"), F.col("status"),
        )).alias("b")
    )
    return best.select(
        "review_id",
        F.col("b.run_id").alias("run_id"),
        F.col("b.scored_at").alias("scored_at"),
        (-F.col("b.neg_score")).alias("sentiment_score"),
        F.col("b.status").alias("status"),
    )


def stale_scorings(clean: DataFrame, latest: DataFrame, scored_texts: DataFrame) -> DataFrame:
    """Reviews whose text has changed since their current model scoring.

    ``scored_texts`` tells by review_id and run_id the SHA-256 of the text that
    was scored. A review is listed if none of its current texts has that hash,
    with the smallest of these texts. Copies of a text collapse before the join.
    """
    texts = clean.where(F.col("review_id").isNotNull() & ~_is_empty_body()).select("review_id", "review_body").distinct()
    seen = scored_texts.select("review_id", "run_id", "text_sha256", F.col("text_chars").alias("scored_chars")).distinct()
    current = latest.where("status = 'scored'").select("review_id", "run_id", "scored_at").join(
        seen, ["review_id", "run_id"])
    compared = texts.join(current, "review_id").groupBy("review_id", "run_id", "scored_at", "scored_chars").agg(
        F.max(F.sha2("review_body", 256) == F.col("text_sha256")).alias("same"), F.min("review_body").alias("review_body"))
    return compared.where("not same").select("review_id", "run_id", "scored_at", "scored_chars", "review_body")


def _is_empty_body():
    return F.col("review_body").isNull() | (F.col("review_body") == "")


def cached_sentiment(clean: DataFrame, latest: DataFrame, output: str = "sentiment_score",
                     rows_per_task: int = None, status_output: str = None) -> DataFrame:
    """Clean rows plus their cached sentiment: 3.0 for an empty text, else the
    latest cached score of the review id, else 3.0 (never scored or no id).
    ``status_output`` names a column that tells these apart: ``empty``,
    ``scored``, and ``error`` for a failed or missing scoring.

    With ``rows_per_task``, review ids carried by more rows than that (a
    review delivered very many times) are salted across tasks; their count
    comes from a narrow count of the review ids. Without it, such ids are
    left to adaptive execution's skew splitting.
    """
    cache = latest.select("review_id", F.col("sentiment_score").alias("_cached"),
                          *([F.col("status").alias("_outcome")] if status_output else []))
    # Told before the join, so that texts need not cross it unless the caller keeps them.
    rows = clean.withColumn("_no_text", _is_empty_body())
    if rows_per_task:
        counts = clean.where(F.col("review_id").isNotNull()).groupBy("review_id").agg(
            F.count(F.lit(1)).alias("n"))
        hot = hot_keys_from_counts(counts, ["review_id"], "n", rows_per_task)
        joined = lookup_join(rows, cache, ["review_id"], hot_keys=hot,
                             rows_per_task=rows_per_task, spread_by=[c for c in clean.columns if c != "review_body"])
    else:
        joined = lookup_join(rows, cache, ["review_id"])
    score = F.when(F.col("_no_text"), F.lit(NEUTRAL_SCORE)).otherwise(
        F.coalesce(F.col("_cached"), F.lit(NEUTRAL_SCORE))
    )
    if status_output:
        joined = joined.withColumn(status_output, F.when(F.col("_no_text"), F.lit("empty")).otherwise(
            F.coalesce("_outcome", F.lit("error"))))
    return joined.withColumn(output, score).drop("_cached", "_outcome", "_no_text")


def cached_score_rollup(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """The trust-score rollup of clean rows scored from the cache, without a row-level join.

    Clean rows are first counted per (review id, empty text, product, parent,
    category), so every copy of a review collapses map-side into one row
    before the join with the cache; a review delivered very often cannot
    load one task. Each group then carries its cached score times its rows.
    Columns: product_id, product_parent, product_category, n, rating_sum,
    sentiment_sum.
    """
    groups = clean.groupBy(
        "review_id", _is_empty_body().alias("is_empty"),
        "product_id", "product_parent", "product_category",
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("star_rating").alias("rating_sum"))
    cache = latest.select("review_id", F.col("sentiment_score").alias("_cached"))
    score = F.when(F.col("is_empty"), F.lit(NEUTRAL_SCORE)).otherwise(
        F.coalesce(F.col("_cached"), F.lit(NEUTRAL_SCORE)))
    return (
        groups.join(cache, "review_id", "left")
        .groupBy("product_id", "product_parent", "product_category")
        .agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum"),
             F.sum(F.col("n") * score).alias("sentiment_sum"))
    )


def sentiment_status_counts(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Clean reviews by scoring outcome: empty, scored or error, with shares.

    Rows are first counted per (review id, empty) so repeated reviews shrink
    before the join with the cache.
    """
    per_id = clean.groupBy("review_id", _is_empty_body().alias("is_empty")).agg(
        F.count(F.lit(1)).alias("n")
    )
    cache = latest.select("review_id", F.col("status").alias("cached_status"))
    status = (
        F.when(F.col("is_empty"), F.lit("empty"))
        .when(F.col("cached_status") == "scored", F.lit("scored"))
        .otherwise(F.lit("error"))
    )
    counts = (
        per_id.join(cache, "review_id", "left")
        .groupBy(status.alias("status"))
        .agg(F.sum("n").cast("bigint").alias("review_count"))
    )
    return counts.select(
        "status", "review_count",
        (F.col("review_count") / F.sum("review_count").over(Window.partitionBy())).alias("share"),
    )


def status_counts(scored: DataFrame, status: str = "sentiment_status") -> DataFrame:
    """Scored rows by outcome: status, review_count and share."""
    counts = scored.groupBy(F.col(status).alias("status")).agg(F.count("*").alias("review_count"))
    return counts.select(
        "status", "review_count", (F.col("review_count") / F.sum("review_count").over(Window.partitionBy())).alias("share"))


def sentiment_backlog(clean: DataFrame, latest: DataFrame,
                      max_chars: int | None = MAX_TEXT_CHARS) -> DataFrame:
    """Review ids whose text still needs a model scoring, with the text to score.

    Listed: non-NULL ids of clean rows with a non-empty body and no valid
    cached scoring. An id with several texts offers its smallest one.
    """
    texts = (
        clean.where(F.col("review_id").isNotNull() & ~_is_empty_body())
        .groupBy("review_id")
        .agg(F.min(prepared_text("review_body", max_chars)).alias("sentiment_text"))
    )
    valid = latest.where(F.col("status") == "scored").select("review_id")
    return texts.join(valid, "review_id", "left_anti")


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL. Tables: review_rows, sentiment_terms, review_logits.
# ---------------------------------------------------------------------------


_SQL_TEXT = ("CASE WHEN review_body IS NULL OR review_body = '' THEN NULL "
             "ELSE substring(review_body, 1, 1000) END")


def _sql_stars_of_d(d: str) -> str:
    num = " + ".join(f"{k}.0 * exp({d} * ({k} - 3) / 2.0)" for k in range(1, 6))
    den = " + ".join(f"exp({d} * ({k} - 3) / 2.0)" for k in range(1, 6))
    return f"(({num}) / ({den}))"


SENTIMENT_INPUT_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL})
SELECT review_id, {_SQL_TEXT} AS sentiment_text,
       CAST(length({_SQL_TEXT}) AS INTEGER) AS text_chars,
       CASE WHEN ({_SQL_TEXT}) IS NULL THEN 'empty' ELSE 'text' END AS status
FROM clean
"""

LEXICON_SENTIMENT_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL}),
w AS (
  SELECT term, max(CASE WHEN polarity = 1 THEN 1 ELSE 0 END)
             - max(CASE WHEN polarity = -1 THEN 1 ELSE 0 END) AS weight
  FROM sentiment_terms GROUP BY term
),
t AS (SELECT *, row_number() OVER () AS rid, {_SQL_TEXT} AS txt FROM clean),
words AS (
  SELECT rid, unnest(regexp_extract_all(lower(txt), '\\p{{L}}+')) AS word
  FROM t WHERE txt IS NOT NULL
),
hits AS (SELECT rid, sum(weight) AS d FROM words JOIN w ON word = term GROUP BY rid)
SELECT t.* EXCLUDE (rid, txt),
  CASE WHEN txt IS NULL THEN 3.0
       ELSE {_sql_stars_of_d('CAST(coalesce(hits.d, 0) AS DOUBLE)')} END AS sentiment_score
FROM t LEFT JOIN hits USING (rid)
"""


def _sql_expected_stars(a: str) -> str:
    m = f"list_max({a})"
    num = " + ".join(f"{k}.0 * exp({a}[{k}] - {m})" for k in range(1, 6))
    den = " + ".join(f"exp({a}[{k}] - {m})" for k in range(1, 6))
    return (f"CASE WHEN {a} IS NULL OR len({a}) <> 5 "
            f"OR len(list_filter({a}, lambda x: x IS NULL)) > 0 THEN NULL "
            f"ELSE ({num}) / ({den}) END")


LOGITS_EXPECTED_STARS_SQL = f"""
SELECT review_id, run_id, scored_at, {_sql_expected_stars('logits')} AS expected_stars
FROM review_logits
"""

LOGITS_WITH_FALLBACK_SQL = f"""
SELECT review_id, run_id, scored_at,
       coalesce({_sql_expected_stars('logits')}, 3.0) AS sentiment_score,
       CASE WHEN ({_sql_expected_stars('logits')}) IS NULL THEN 'error' ELSE 'scored' END AS status
FROM review_logits
"""

LATEST_LOGITS_SQL = f"""
WITH f AS ({LOGITS_WITH_FALLBACK_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY review_id
           ORDER BY scored_at DESC, run_id DESC, sentiment_score ASC, status DESC) AS rn
  FROM f
)
SELECT review_id, run_id, scored_at, sentiment_score, status FROM r WHERE rn = 1
"""

CACHED_SENTIMENT_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL}), latest AS ({LATEST_LOGITS_SQL})
SELECT clean.*,
  CASE WHEN review_body IS NULL OR review_body = '' THEN 3.0
       ELSE coalesce(latest.sentiment_score, 3.0) END AS sentiment_score
FROM clean LEFT JOIN latest USING (review_id)
"""

SENTIMENT_STATUS_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL}), latest AS ({LATEST_LOGITS_SQL}),
s AS (
  SELECT CASE WHEN review_body IS NULL OR review_body = '' THEN 'empty'
              WHEN latest.status = 'scored' THEN 'scored' ELSE 'error' END AS status
  FROM clean LEFT JOIN latest USING (review_id)
)
SELECT status, count(*) AS review_count,
       count(*) / sum(count(*)) OVER () AS share
FROM s GROUP BY status
"""

SENTIMENT_BACKLOG_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL}), latest AS ({LATEST_LOGITS_SQL}),
t AS (
  SELECT review_id, min(substring(review_body, 1, 1000)) AS sentiment_text
  FROM clean
  WHERE review_id IS NOT NULL AND review_body IS NOT NULL AND review_body <> ''
  GROUP BY review_id
)
SELECT t.review_id, t.sentiment_text FROM t
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.review_id = t.review_id AND l.status = 'scored')
"""
