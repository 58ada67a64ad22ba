"""Data profiling of raw and standardized reviews.

These checks explain what the trust job silently absorbs: unparsable
values, repeated deliveries, products filed under several parents, and
category spellings that reports count separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.parsing import lenient_int, strict_date
from starlens.lineage import materialize
from starlens.operators.standardize import STANDARDIZED_REVIEWS_SQL, sql_date, sql_lenient_int
from starlens.schema import REVIEW_COLUMNS

_NUMERIC = ("star_rating", "helpful_votes", "total_votes")


def _invalid(c: str):
    value = F.col(c)
    if c in _NUMERIC:
        return value.isNotNull() & lenient_int(value).isNull()
    if c == "review_date":
        return value.isNotNull() & strict_date(value).isNull()
    return F.lit(False)


def column_quality_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, blank values (empty or spaces only), unparsable values.

    One aggregate over the raw rows computes all counts; the result is then
    turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in REVIEW_COLUMNS:
        value = F.col(c)
        aggs += [
            F.count_if(value.isNull()).alias(f"{c}__null"),
            F.count_if(value.isNotNull() & (F.trim(value) == "")).alias(f"{c}__blank"),
            F.count_if(_invalid(c)).alias(f"{c}__invalid"),
        ]
    wide = raw.agg(*aggs)
    per_column = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__null").alias("null_count"),
            F.col(f"{c}__blank").alias("blank_count"),
            F.col(f"{c}__invalid").alias("invalid_count"),
        )
        for c in REVIEW_COLUMNS
    ])).alias("p")
    return wide.select("row_count", per_column).select(
        "p.column_name", F.col("row_count").cast("bigint").alias("row_count"),
        F.col("p.null_count").cast("bigint").alias("null_count"),
        F.col("p.blank_count").cast("bigint").alias("blank_count"),
        F.col("p.invalid_count").cast("bigint").alias("invalid_count"),
    )


def distinct_reviews(raw: DataFrame) -> DataFrame:
    """Raw records without exact repeats (all fifteen columns, NULL equal to NULL).

    Later vote snapshots differ in some column and stay. Exact copies are
    merged by partial aggregation before the shuffle, so a record delivered
    millions of times shuffles once per task.
    """
    return raw.select(*REVIEW_COLUMNS).distinct()


def duplicate_reviews(raw: DataFrame) -> DataFrame:
    """Review ids in more than one raw row, with the number of differing versions."""
    versions = (
        raw.where(F.col("review_id").isNotNull())
        .groupBy(*REVIEW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_id = versions.groupBy("review_id").agg(
        F.sum("copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
    )
    return per_id.where(F.col("row_count") > 1)


def _product_parent_pairs(std: DataFrame) -> DataFrame:
    """Distinct (product_id, product_parent) with rows per pair; NULL parents kept."""
    return std.groupBy("product_id", "product_parent").agg(F.count(F.lit(1)).alias("n"))


def parent_conflicts(std: DataFrame) -> DataFrame:
    """Products filed under two or more different non-NULL parents.

    Rows are first reduced to one per (product, parent), so the per-product
    step sees one row per parent, not per review.
    """
    pairs = _product_parent_pairs(std)
    per_product = pairs.groupBy("product_id").agg(
        F.count(F.col("product_parent")).cast("int").alias("parent_count"),
        F.array_sort(F.collect_list("product_parent")).alias("parents"),
        F.sum("n").cast("bigint").alias("row_count"),
    )
    return per_product.where(F.col("parent_count") >= 2)


def parent_conflict_components(std: DataFrame) -> DataFrame:
    """Parents linked through shared products, grouped into connected components.

    Each product links all its parents; links chain. The components are
    found by min-label propagation on the parent-product graph: a product
    takes the smallest label among its parents, a parent the smallest among
    its products; then each parent also takes the label of its label
    (pointer jumping), which halves long chains every round. Rounds repeat
    until no label changes; labels only ever decrease, so this always ends.
    Every round is grouped aggregates and joins, with no pair enumeration
    within a product, and the labels are materialized each round to keep
    the plan short. Output: one row per parent in a component of two or
    more parents; the component is named by its smallest parent.
    """
    edges = (
        std.where(F.col("product_parent").isNotNull())
        .select("product_id", "product_parent").distinct()
    )
    linking = edges.groupBy("product_id").agg(F.count(F.lit(1)).alias("k")).where("k >= 2")
    edges = materialize(edges.join(linking.select("product_id"), "product_id"))

    labels = materialize(
        edges.select("product_parent").distinct().withColumn("label", F.col("product_parent"))
    )
    while True:
        product_label = (
            edges.join(labels, "product_parent")
            .groupBy("product_id").agg(F.min("label").alias("plabel"))
        )
        proposed = (
            edges.join(product_label, "product_id")
            .groupBy("product_parent").agg(F.min("plabel").alias("new_label"))
        )
        stepped = labels.join(proposed, "product_parent", "left").select(
            "product_parent", "label",
            F.least(F.col("label"), F.coalesce("new_label", "label")).alias("stepped"),
        )
        label_of = labels.select(F.col("product_parent").alias("_node"),
                                 F.col("label").alias("_node_label"))
        updated = materialize(
            stepped.join(label_of, stepped["stepped"] == label_of["_node"], "left").select(
                "product_parent",
                F.least(F.col("stepped"), F.coalesce("_node_label", "stepped")).alias("new"),
                F.col("label").alias("old"),
            )
        )
        changed = updated.where(F.col("new") < F.col("old")).limit(1).count()
        labels = updated.select("product_parent", F.col("new").alias("label"))
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("component_size") >= 2)
        .select("product_parent", F.col("label").alias("component"),
                F.col("component_size").cast("bigint").alias("component_size"))
    )


# Leading and trailing Unicode white space.
_OUTER_WHITESPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"


def category_key(c) -> F.Column:
    """Category compared without case and surrounding white space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, _OUTER_WHITESPACE, ""))


def category_variants(std: DataFrame) -> DataFrame:
    """Category spellings that differ only in case or surrounding white space.

    Rows are counted per exact category first; the comparison then runs
    over the distinct categories, a small table.
    """
    counts = std.groupBy("product_category").agg(F.count(F.lit(1)).alias("row_count"))
    keyed = counts.withColumn("category_key", category_key("product_category"))
    spellings = keyed.groupBy("category_key").agg(F.count(F.lit(1)).alias("spellings"))
    return (
        keyed.join(spellings.where("spellings >= 2"), "category_key")
        .select("product_category", "category_key",
                F.col("row_count").cast("bigint").alias("row_count"))
    )


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL.
# ---------------------------------------------------------------------------


def _profile_select(c: str) -> str:
    if c in _NUMERIC:
        invalid = f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({sql_lenient_int(c)}) IS NULL)"
    elif c == "review_date":
        invalid = f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({sql_date(c)}) IS NULL)"
    else:
        invalid = "0"
    return (f"SELECT '{c}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '') AS blank_count, "
            f"CAST({invalid} AS BIGINT) AS invalid_count FROM review_rows")


COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_select(c) for c in REVIEW_COLUMNS)

DISTINCT_REVIEWS_SQL = "SELECT DISTINCT * FROM review_rows"

DUPLICATE_REVIEWS_SQL = """
SELECT review_id, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM review_rows r2
                              WHERE r2.review_id = r.review_id)) AS distinct_versions
FROM review_rows r WHERE review_id IS NOT NULL
GROUP BY review_id HAVING count(*) > 1
"""

PARENT_CONFLICTS_SQL = f"""
WITH std AS ({STANDARDIZED_REVIEWS_SQL})
SELECT product_id, CAST(count(DISTINCT product_parent) AS INTEGER) AS parent_count,
       list_sort(list(DISTINCT product_parent) FILTER (WHERE product_parent IS NOT NULL)) AS parents,
       count(*) AS row_count
FROM std GROUP BY product_id HAVING count(DISTINCT product_parent) >= 2
"""

PARENT_CONFLICT_COMPONENTS_SQL = f"""
WITH RECURSIVE
pairs AS (
  SELECT DISTINCT product_id, product_parent FROM ({STANDARDIZED_REVIEWS_SQL}) std
  WHERE product_parent IS NOT NULL
),
links AS (
  SELECT DISTINCT a.product_parent AS a, b.product_parent AS b
  FROM pairs a JOIN pairs b USING (product_id)
),
reach(src, dst) AS (
  SELECT a, b FROM links
  UNION
  SELECT reach.src, links.b FROM reach JOIN links ON reach.dst = links.a
),
comp AS (SELECT src AS product_parent, min(dst) AS component FROM reach GROUP BY src),
sizes AS (SELECT component, count(*) AS component_size FROM comp GROUP BY component)
SELECT product_parent, component, component_size
FROM comp JOIN sizes USING (component) WHERE component_size >= 2
"""

CATEGORY_VARIANTS_SQL = f"""
WITH std AS ({STANDARDIZED_REVIEWS_SQL}),
c AS (
  SELECT product_category, count(*) AS row_count,
         lower(regexp_replace(product_category, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS category_key
  FROM std GROUP BY product_category
)
SELECT product_category, category_key, row_count FROM c
WHERE category_key IN (SELECT category_key FROM c GROUP BY category_key HAVING count(*) >= 2)
"""
