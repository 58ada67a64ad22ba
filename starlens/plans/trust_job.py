"""The batch trust job: raw reviews in, four published tables and reports out.

    raw --standardize--> typed --quality checks--> clean = review_master (published)
    review_master --sentiment--> scored (narrow, materialized)
    scored --rollup--> product_scores, parent_scores, reports
    scored + per-pair scores --join--> master_trust_score

``review_master`` is published first and scoring reads the written table.
Sentiment is computed once: the narrow scored rows (keys, rating, date,
score; no texts) are materialized (checkpoint in the session's shared
checkpoint folder when it has one) and every output reads that copy.
Reports aggregate the materialized (product, parent, category) rollup, so
no report repeats upstream work or touches individual master rows. The funnel
counts raw rows on their way into ``review_master``. The
sentiment source is pluggable: the word-list scorer, the scorer cache of an
earlier model run, or live model inference.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.lineage import materialize
from starlens.operators import reports
from starlens.operators.joins import DEFAULT_ROWS_PER_TASK
from starlens.operators.quality import clean_reviews
from starlens.operators.scoring import RATING_WEIGHT, SENTIMENT_WEIGHT, TrustTables
from starlens.operators.sentiment import cached_sentiment, latest_logits, lexicon_sentiment, status_counts
from starlens.operators.standardize import standardize_reviews
from starlens.schema import REVIEW_COLUMNS, require_review_columns
from starlens.operators.trained_sentiment import train_sentiment, trained_sentiment
from starlens.sources.sinks import DEFAULT_FORMAT, DEFAULT_NAMESPACE, publish_table, table_location

OUTPUT_TABLES = ("review_master", "product_scores", "parent_scores", "master_trust_score")

# Columns of the scored reviews that the trust scores and reports use.
SCORED_COLUMNS = ("product_id", "product_parent", "product_title", "product_category",
                  "star_rating", "review_date", "sentiment_score")

# Kept beside them where the scorer delivers them.
CARRIED_COLUMNS = ("review_id", "sentiment_status")


@dataclass
class TrustJobConfig:
    """Parameters of the batch trust job and their defaults."""

    marketplace: str = "US"
    iqr_multiplier: float = 1.5
    rating_weight: float = RATING_WEIGHT
    sentiment_weight: float = SENTIMENT_WEIGHT
    top_categories: int = 10
    top_category_trust: int = 15
    namespace: str = DEFAULT_NAMESPACE
    table_format: str = DEFAULT_FORMAT
    exact_fences: bool = True
    rows_per_task: int = DEFAULT_ROWS_PER_TASK
    #: Writes a table under its name and reads it back; without one, tables go to ``namespace``.
    sink: Callable[[DataFrame, str], DataFrame] | None = None

    def write(self, df: DataFrame, table: str) -> DataFrame:
        return self.sink(df, table) if self.sink else publish_table(df, table, self.namespace, self.table_format)


@dataclass
class TrustJobResult:
    """What one run delivers: the published tables (read back), funnel and reports."""

    tables: dict = field(default_factory=dict)
    funnel: DataFrame = None
    reports: dict = field(default_factory=dict)
    trust: TrustTables = None

    @property
    def master(self) -> DataFrame:
        return self.tables["master_trust_score"]

    def table_counts(self) -> DataFrame:
        """One row per published table: table_name, row_count."""
        parts = [
            t.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
            for name, t in self.tables.items()
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def lexicon_scorer(terms: DataFrame):
    """Sentiment source: the word-list scorer over ``terms``."""
    return lambda clean: lexicon_sentiment(clean, terms)


def cached_scorer(logits: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK):
    """Sentiment source: the latest cached model scoring of each review.

    Review ids delivered more than ``rows_per_task`` times are salted in the
    join with the cache.
    """
    latest = latest_logits(logits)
    return lambda clean: cached_sentiment(clean, latest, rows_per_task=rows_per_task,
                                          status_output="sentiment_status")


def run_trust_job(raw: DataFrame, score_sentiment, config: TrustJobConfig = None,
                  publish: bool = True) -> TrustJobResult:
    """Run the batch job over raw review records.

    ``score_sentiment`` maps clean rows to clean rows plus ``sentiment_score``.
    With ``publish`` the four tables, the reports and the funnel are written to ``config.namespace``,
    replacing earlier contents; otherwise they stay lazy DataFrames. A scorer that also gives
    ``sentiment_status`` adds the report ``sentiment_status_counts``.
    """
    config = config or TrustJobConfig()
    require_review_columns(raw)
    standardized = standardize_reviews(raw, config.marketplace)
    if not publish:
        result = score_reviews(standardized, score_sentiment, config, publish)
        result.funnel = reports.stage_funnel(raw, result.master, config.marketplace)
        return result
    arriving, seen = reports.counted_arrivals(raw, config.marketplace)
    clean = clean_reviews(standardize_reviews(arriving, config.marketplace), config.marketplace,
                          config.iqr_multiplier, config.exact_fences, population=standardized)
    result = score_clean_reviews(clean, score_sentiment, config)
    result.funnel = config.write(
        reports.written_funnel(seen, result.tables["review_master"], result.master), "stage_funnel")
    return result


def score_reviews(standardized: DataFrame, score_sentiment, config: TrustJobConfig,
                  publish: bool = True) -> TrustJobResult:
    """``run_trust_job`` for reviews that are standardized already; without the funnel."""
    clean = clean_reviews(standardized, config.marketplace, config.iqr_multiplier, config.exact_fences)
    return score_clean_reviews(clean, score_sentiment, config, publish)


def score_clean_reviews(clean: DataFrame, score_sentiment, config: TrustJobConfig,
                        publish: bool = True) -> TrustJobResult:
    """``score_reviews`` for reviews that have passed the quality checks."""
    result = TrustJobResult()
    # review_master is written first; scoring reads the written table, so
    # the raw parse and the fences are not repeated downstream.
    review_master = config.write(clean, "review_master") if publish else clean
    result.tables["review_master"] = review_master
    # Score every text once and keep only what the aggregates need.
    scored = score_sentiment(review_master)
    carried = [c for c in CARRIED_COLUMNS if c in scored.columns]
    scored = materialize(scored.select(*SCORED_COLUMNS, *carried))
    return add_scores(result, TrustTables(scored, config.rating_weight, config.sentiment_weight), config, publish)


def add_scores(result: TrustJobResult, trust: TrustTables, config: TrustJobConfig, publish: bool = True) -> TrustJobResult:
    """Complete ``result``, which has ``review_master``, with the score tables and reports of ``trust``."""
    result.trust, scored = trust, trust.scored
    # The companies come first: they need the rollup, which then serves the products too.
    outputs = {
        "parent_scores": trust.company_scores(),
        "product_scores": trust.product_scores(),
        "master_trust_score": trust.master_scores(config.rows_per_task),
    }
    for name in OUTPUT_TABLES[1:]:
        df = outputs[name]
        result.tables[name] = config.write(df, name) if publish else df

    # Reports aggregate the materialized rollup and scored rows, never the
    # master rows: each master row's scores are those of its group.
    result.reports = {
        "top_categories": reports.top_categories(trust.category_counts(), config.top_categories,
                                                 count_col="n"),
        "rating_distribution": reports.rating_distribution(scored),
        "product_score_histogram": reports.product_histogram_from_scores(trust.products),
        "company_score_histogram": reports.company_histogram_from_scores(trust.companies),
        "category_trust_scores": reports.category_trust_from_rollup(
            trust.scored_rollup(), config.top_category_trust),
    }
    if "sentiment_status" in scored.columns:
        result.reports["sentiment_status_counts"] = status_counts(scored)
    if publish:
        result.reports = {name: config.write(report, name) for name, report in result.reports.items()}
    return result


def review_trust_job(raw: DataFrame, terms: DataFrame, config: TrustJobConfig = None,
                     publish: bool = True) -> TrustJobResult:
    """The batch job with the word-list scorer."""
    return run_trust_job(raw, lexicon_scorer(terms), config, publish)


def cached_trust_job(raw: DataFrame, logits: DataFrame, config: TrustJobConfig = None,
                     publish: bool = True) -> TrustJobResult:
    """The batch job with sentiment read from the scorer cache instead of a model run."""
    config = config or TrustJobConfig()
    return run_trust_job(raw, cached_scorer(logits, config.rows_per_task), config, publish)


def trained_trust_job(raw: DataFrame, config: TrustJobConfig) -> TrustJobResult:
    """The batch job with a sentiment model that learns from the reviews themselves.

    The models are stored in a new folder in the namespace's location; the table
    ``sentiment_models`` names it, so that later runs can load them.
    """
    def scorer(clean: DataFrame) -> DataFrame:
        model = train_sentiment(clean)
        location = table_location(clean.sparkSession, config.namespace, "sentiment_model")
        if location:
            folder = f"{location}-{uuid4().hex}"
            model.save(folder)
            stored = clean.sparkSession.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("stored_at"))
            publish_table(stored, "sentiment_models", config.namespace, config.table_format)
        return trained_sentiment(clean, model)

    return run_trust_job(raw, scorer, config)


def report_measures(result: TrustJobResult) -> DataFrame:
    """Funnel and reports of one run as one table: report, item, measure, value.

    ``item`` is what a report's row is about: its category, star rating, score
    bin or status. Every other column of the row becomes a measure.
    """
    items = {"product_category": F.col("product_category"), "star_rating": F.col("star_rating").cast("string"),
             "bin_start": F.format_string("%.2f", "bin_start"), "status": F.col("status")}
    parts = []
    for name, report in {"stage_funnel": result.funnel, **result.reports}.items():
        about = next((column for column in items if column in report.columns), None)
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                    for c in report.columns if c != about]
        parts.append(report.select(F.lit(name).alias("report"), items.get(about, F.lit("all")).alias("item"),
                                   F.inline(F.array(*measures))))
    return reduce(DataFrame.unionByName, parts)


def publish_master(spark: SparkSession, master: DataFrame,
                   namespace: str = DEFAULT_NAMESPACE, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Write the master rows as ``master_trust_score``, replacing earlier contents."""
    return publish_table(master, "master_trust_score", namespace, fmt)


__all__ = [
    "add_scores",
    "OUTPUT_TABLES",
    "RATING_WEIGHT",
    "SENTIMENT_WEIGHT",
    "REVIEW_COLUMNS",
    "TrustJobConfig",
    "TrustJobResult",
    "cached_trust_job",
    "publish_master",
    "report_measures",
    "review_trust_job",
    "run_trust_job",
    "score_clean_reviews",
    "score_reviews",
    "trained_trust_job",
]
