"""Batch loads of landed review files into ``review_master``.

* ``landing_batch_load`` parses every landed file, standardizes and cleans
  all rows together (fences over the US rows of all files) and replaces
  ``review_master``.
* ``review_master_merge`` upserts files by review id, later deliveries
  replacing earlier ones, and records which files it applied, so a rerun
  after a stop picks up exactly the files not yet applied.
* ``landing_line_quarantine`` keeps the lines that loading cuts, pads or skips.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.quality import CLEAN_REVIEWS_SQL, clean_reviews, clean_reviews_sql
from starlens.operators.sentiment import LEXICON_SENTIMENT_SQL
from starlens.operators.standardize import (
    STANDARDIZED_REVIEWS_SQL,
    sql_date,
    sql_rating,
    sql_votes,
    standardize_reviews,
)
from starlens.schema import REVIEW_COLUMNS
from starlens.sources.landing import UNQUOTED_REVIEW_LINES_SQL, parse_review_lines
from starlens.sources.sinks import publish_table, stored_table

LINEAGE = ("file_name", "line_no")
ARRIVAL = ("arrived_at", *LINEAGE)


def standardized_lines(lines: DataFrame) -> DataFrame:
    """Landed lines parsed (unquoted) and standardized, with file_name and line_no first."""
    std = standardize_reviews(parse_review_lines(lines, quoted=False))
    return std.select(*LINEAGE, *REVIEW_COLUMNS)


def arrived_reviews(lines: DataFrame) -> DataFrame:
    """``standardized_lines`` with the arrival time of each row's file first."""
    arrivals = lines.select("file_name", "arrived_at").distinct()
    return standardized_lines(lines).join(arrivals, "file_name").select(*ARRIVAL, *REVIEW_COLUMNS)


def landing_batch_load(lines: DataFrame, namespace: str, publish: bool = True) -> DataFrame:
    """Clean review rows of all landed files; written as ``review_master``."""
    clean = clean_reviews(standardized_lines(lines))
    out = clean.select(*LINEAGE, *REVIEW_COLUMNS)
    return publish_table(out, "review_master", namespace) if publish else out


def merge_latest(rows: DataFrame) -> DataFrame:
    """Keep, per non-NULL review_id, the row of the latest file (arrival time,
    then file name) and within it the highest line number; rows without a
    review id are kept, one per (file_name, line_no).

    A grouped ``max`` over an ordering struct: re-deliveries of one review
    are merged map-side, so a review delivered very often loads no task.
    """
    order = ["arrived_at", "file_name", "line_no"]
    cols = [c for c in rows.columns if c not in order]
    keyed = rows.where(F.col("review_id").isNotNull()).groupBy("review_id").agg(
        F.max(F.struct(*order, *[c for c in cols if c != "review_id"])).alias("m")
    ).select("review_id", "m.*")
    unkeyed = rows.where(F.col("review_id").isNull()).dropDuplicates(["file_name", "line_no"])
    return keyed.select(*rows.columns).unionByName(unkeyed.select(*rows.columns))


def _merge_states(spark, namespace: str) -> list[tuple[int, str]]:
    """(version, slot) of the two slots that hold the merged set, the newest last.

    A slot without a complete list of applied files has version 0.
    """
    versions = []
    for slot in ("a", "b"):
        files = stored_table(spark, f"merged_files_{slot}", namespace)
        found = files.agg(F.max("version")).first()[0] if files is not None else None
        versions.append((found or 0, slot))
    return sorted(versions)


def merged_reviews(lines: DataFrame, namespace: str, reset: bool = False) -> DataFrame:
    """Upsert landed files into the merged set of standardized reviews, and return that set.

    The state lives in ``namespace`` in two slots, each with the standardized
    rows (``merged_reviews_*``) and the files applied (``merged_files_*``). A run
    reads the newer slot, skips its files, merges the rest in one step, which
    gives the same rows as applying them one by one in arrival order, and writes
    the older slot, its list of files last. A run that stops anywhere leaves the
    newer slot as it was, and the next one resumes from there. ``reset`` starts
    from an empty state.
    """
    spark = lines.sparkSession
    (_, older), (version, newer) = _merge_states(spark, namespace)

    arrivals = lines.select("file_name", "arrived_at").distinct()
    parsed, columns = arrived_reviews(lines), [*ARRIVAL, *REVIEW_COLUMNS]
    incoming, applied = parsed, arrivals
    if version and not reset:
        done = stored_table(spark, f"merged_files_{newer}", namespace).select(*arrivals.columns)
        names = done.select("file_name")
        applied = done.unionByName(arrivals.join(names, "file_name", "left_anti"))
        held = stored_table(spark, f"merged_reviews_{newer}", namespace)
        incoming = held.select(*columns).unionByName(
            parsed.join(names, "file_name", "left_anti").select(*columns))

    merged = publish_table(merge_latest(incoming.select(*columns)), f"merged_reviews_{older}", namespace)
    publish_table(applied.withColumn("version", F.lit(version + 1)), f"merged_files_{older}", namespace)
    return merged


def review_master_merge(lines: DataFrame, namespace: str, reset: bool = False) -> DataFrame:
    """The clean rows of the merged landed files (``merged_reviews``), also written as ``review_master``."""
    merged = merged_reviews(lines, namespace, reset)
    clean = clean_reviews(merged.select(*LINEAGE, *REVIEW_COLUMNS))
    return publish_table(clean.select(*LINEAGE, *REVIEW_COLUMNS), "review_master", namespace)


def current_reviews(rows: DataFrame) -> DataFrame:
    """The reviews that count among held and landed ones.

    ``rows`` has arrived_at, file_name and line_no, NULL for reviews held before any
    file landed. The latest delivery of a review id replaces all other rows of that
    id; rows without an id stay, and so do held rows that no file replaces.
    """
    landed = merge_latest(rows.where(F.col("file_name").isNotNull()))
    replaced = landed.where(F.col("review_id").isNotNull()).select("review_id")
    held = rows.where(F.col("file_name").isNull()).join(replaced, "review_id", "left_anti")
    return landed.unionByName(held)


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL over the line table review_file_lines.
# ---------------------------------------------------------------------------

STANDARDIZED_LINES_SQL = f"""
SELECT file_name, line_no,
  CASE WHEN marketplace = 'US' THEN 'US' ELSE 'OTHER' END AS marketplace,
  customer_id, review_id, product_id, product_parent,
  trim(product_title, ' ') AS product_title,
  coalesce(trim(product_category, ' '), 'unknown') AS product_category,
  {sql_rating('star_rating')} AS star_rating,
  {sql_votes('helpful_votes')} AS helpful_votes,
  {sql_votes('total_votes')} AS total_votes,
  vine, verified_purchase, review_headline, review_body,
  {sql_date('review_date')} AS review_date
FROM ({UNQUOTED_REVIEW_LINES_SQL}) parsed
WHERE product_id IS NOT NULL
"""

LANDING_BATCH_LOAD_SQL = clean_reviews_sql(STANDARDIZED_LINES_SQL)

MERGED_LINES_SQL = f"""
WITH s AS (
  SELECT s.*, a.arrived_at
  FROM ({STANDARDIZED_LINES_SQL}) s
  JOIN (SELECT file_name, min(arrived_at) AS arrived_at FROM review_file_lines GROUP BY 1) a
  USING (file_name)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY review_id
                               ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
  FROM s WHERE review_id IS NOT NULL
)
SELECT * EXCLUDE (rn, arrived_at) FROM ranked WHERE rn = 1
UNION ALL
SELECT * EXCLUDE (arrived_at) FROM s WHERE review_id IS NULL
"""

REVIEW_MASTER_MERGE_SQL = clean_reviews_sql(MERGED_LINES_SQL)

REFRESHED_REVIEWS_SQL = f"""
WITH landed AS ({MERGED_LINES_SQL})
SELECT * EXCLUDE (file_name, line_no) FROM landed
UNION ALL BY NAME
SELECT * FROM ({STANDARDIZED_REVIEWS_SQL}) held
WHERE review_id IS NULL OR review_id NOT IN (SELECT review_id FROM landed WHERE review_id IS NOT NULL)
"""


def _counted_scores_sql(standardized_sql: str) -> str:
    scored = LEXICON_SENTIMENT_SQL.replace(CLEAN_REVIEWS_SQL, clean_reviews_sql(standardized_sql))
    return f"""
SELECT product_id, count(*) AS reviews, 0.7::DOUBLE * avg(star_rating) + 0.3::DOUBLE * avg(sentiment_score) AS score
FROM ({scored}) scored GROUP BY product_id
"""


LANDING_TRUST_REFRESH_SQL = f"""
SELECT product_id, coalesce(b.reviews, 0) AS reviews_before, coalesce(a.reviews, 0) AS reviews_after,
       b.score AS score_before, a.score AS score_after
FROM ({_counted_scores_sql(STANDARDIZED_REVIEWS_SQL)}) b
FULL JOIN ({_counted_scores_sql(REFRESHED_REVIEWS_SQL)}) a USING (product_id)
"""
