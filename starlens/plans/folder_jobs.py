"""One job per output, run over a folder that holds the review tables as Parquet.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame
(publishing jobs write their tables first and return them read back). The
folder holds ``review_rows``, ``review_file_lines``, ``review_logits`` and
``sentiment_terms``; each function reads only the tables it needs and
lets Catalyst prune their columns.
"""

from base64 import b64decode
from functools import reduce
from uuid import uuid4
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.lineage import materialize
from starlens.operators import profiling, quality, reports, scoring, sentiment, standardize
from starlens.operators.inference import SuppliedNetwork, model_sentiment
from starlens.operators.trained_sentiment import train_sentiment
from starlens.plans import incremental_scoring, landing_jobs, trust_job, trust_refresh, versioned_jobs
from starlens.schema import REVIEW_COLUMNS
from starlens.sources import landing
from starlens.sources.reviews import (
    read_landed_lines,
    read_review_logits,
    read_review_rows,
    read_sentiment_network,
    read_sentiment_terms,
)
from starlens.sources.sinks import DEFAULT_NAMESPACE, ensure_namespace, publish_table, table_location
from starlens.sources.snapshots import Snapshots, fingerprint


# Default namespaces: each publishing job writes its own, so no job replaces
# tables that another job's returned DataFrame still reads.
CACHED_NAMESPACE = "cached_trust_scores"
MODEL_NAMESPACE = "model_trust_scores"
TRAINED_NAMESPACE = "trained_trust_scores"
REPORT_NAMESPACE = "trust_reports"
BACKLOG_NAMESPACE = "backlog_scoring"
NETWORK_NAMESPACE = "network_scoring"
REFRESH_NAMESPACE = "trust_refresh"
VERSIONS_NAMESPACE = "trust_versions"
STAGES_NAMESPACE = "trust_stages"
LANDING_NAMESPACE = "landed_reviews"
MERGE_NAMESPACE = "review_merge"
MASTER_ONLY_NAMESPACE = "published_master"
ALL_TABLES_NAMESPACE = "published_tables"


# --- standardization and quality checks -------------------------------------

def _std(spark, data_dir):
    return standardize.standardize_reviews(read_review_rows(spark, data_dir))


def _clean(spark, data_dir, exact=True):
    return quality.clean_reviews(_std(spark, data_dir), exact=exact)


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns standardized: marketplace bucket, ids as delivered, trimmed title, defaulted category."""
    return standardize.standardize_text(read_review_rows(spark, data_dir))


def standardize_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's delivered rating text beside its clamped 1-5 integer rating."""
    return standardize.standardize_rating(read_review_rows(spark, data_dir))


def standardize_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpful and total votes as integers: missing -> 0, junk -> NULL."""
    return standardize.standardize_votes(read_review_rows(spark, data_dir))


def standardize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's delivered date text beside its strict calendar-date parse."""
    return standardize.standardize_date(read_review_rows(spark, data_dir))


def standardize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """All standardization rules in one pass; records without a product id dropped."""
    return _std(spark, data_dir)


def vote_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact upper outlier fence of each vote column over the US reviews."""
    return quality.vote_fences(quality.us_rows(_std(spark, data_dir)))


def vote_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote fences from mergeable quantile sketches (rank error about N/10000)."""
    return quality.vote_fences_approx(quality.us_rows(_std(spark, data_dir)))


def clip_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """US reviews' vote columns clipped at their exact fences; every row kept."""
    return quality.clip_votes(_std(spark, data_dir))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review_master content: US reviews, votes clipped, valid date and rating."""
    return _clean(spark, data_dir)


def clean_reviews_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews with fences from approximate quartiles."""
    return _clean(spark, data_dir, exact=False)


def reject_quarantine(spark: SparkSession, data_dir: str,
                      namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Write the rejected raw rows with their reason as ``review_quarantine``
    (beside ``review_master``) and return them read back."""
    rejected = quality.reject_quarantine(read_review_rows(spark, data_dir))
    return publish_table(rejected, "review_quarantine", namespace)


# --- profiling ----------------------------------------------------------------

def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: NULLs, blank values and values standardization cannot parse."""
    return profiling.column_quality_profile(read_review_rows(spark, data_dir))


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids delivered more than once, with how many differing versions."""
    return profiling.duplicate_reviews(read_review_rows(spark, data_dir))


def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with exact repeats removed; differing versions kept."""
    return profiling.distinct_reviews(read_review_rows(spark, data_dir))


def parent_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products filed under two or more parent companies."""
    return profiling.parent_conflicts(_std(spark, data_dir))


def parent_conflict_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent companies grouped by shared products into connected groups."""
    return profiling.parent_conflict_components(_std(spark, data_dir))


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spellings that differ only in case or surrounding white space."""
    return profiling.category_variants(_std(spark, data_dir))


# --- sentiment ----------------------------------------------------------------

def _lexicon(spark, data_dir):
    return sentiment.lexicon_sentiment(_clean(spark, data_dir),
                                       read_sentiment_terms(spark, data_dir))


def _latest(spark, data_dir):
    return sentiment.latest_logits(read_review_logits(spark, data_dir))


def sentiment_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text each clean review hands to a scorer (first 1000 code points), or empty."""
    return sentiment.sentiment_input(_clean(spark, data_dir))


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews scored 1-5 by the word-list scorer."""
    return _lexicon(spark, data_dir)


def sentiment_expected_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected stars of every cached scoring; NULL for invalid logits."""
    return sentiment.logits_expected_stars(read_review_logits(spark, data_dir))


def sentiment_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cached scoring with a usable score: expected stars, or 3.0 and status error."""
    return sentiment.logits_with_fallback(read_review_logits(spark, data_dir))


def latest_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current cached score per review id, the latest scoring winning."""
    return _latest(spark, data_dir)


def sentiment_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews by scoring outcome (empty, scored, error) with shares."""
    return sentiment.sentiment_status_counts(_clean(spark, data_dir), _latest(spark, data_dir))


def sentiment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids whose text still needs a model scoring, with the text."""
    return sentiment.sentiment_backlog(_clean(spark, data_dir), _latest(spark, data_dir))


def model_sentiment_scoring(spark: SparkSession, data_dir: str, loader, batch_size: int = 64) -> DataFrame:
    """Clean reviews scored by batched inference on the workers with the model that
    ``loader`` builds there (see ``starlens.operators.inference``)."""
    return model_sentiment(_clean(spark, data_dir), loader, batch_size=batch_size,
                           status_output="sentiment_status")


def network_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews scored by the network and tokenizer that ``sentiment_network`` holds.

    The counts of scored, empty and failed texts are kept as ``network_scoring_counts``.
    """
    files = {row["file_name"]: b64decode(row["content_base64"]) for row in read_sentiment_network(spark, data_dir).collect()}
    network = SuppliedNetwork(files["model.onnx"], files["tokenizer.json"])
    scored = materialize(model_sentiment(
        _clean(spark, data_dir).select("review_id", "review_body"), network, batch_size=1024,
        max_chars=sentiment.MAX_TEXT_CHARS, status_output="status").select("review_id", "sentiment_score", "status"))
    counts = scored.groupBy("status").agg(F.count("*").alias("review_count"))
    publish_table(counts, "network_scoring_counts", NETWORK_NAMESPACE)
    return scored


def backlog_scoring(spark: SparkSession, data_dir: str, namespace: str = None, with_logits=None) -> DataFrame:
    """Score the reviews without a valid model scoring and append them to the stored scorer cache.

    The cache begins with ``review_logits``; a second run scores only what is left.
    Without ``with_logits`` a model learns from the clean reviews first.
    """
    namespace = namespace or f"{BACKLOG_NAMESPACE}_{crc32(data_dir.encode()):08x}"
    clean = _clean(spark, data_dir)
    incremental_scoring.open_cache(read_review_logits(spark, data_dir), namespace)
    return incremental_scoring.score_backlog(clean, namespace, with_logits or train_sentiment(clean).with_logits)


# --- trust scores ---------------------------------------------------------------

def average_product_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's mean clean star rating and clean review count."""
    return scoring.average_product_rating(_clean(spark, data_dir))


def product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product trust scores from word-list sentiment (the product_scores table)."""
    return scoring.product_scores(_lexicon(spark, data_dir))


def company_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent-company trust scores weighted by reviews (the parent_scores table)."""
    return scoring.company_scores(_lexicon(spark, data_dir))


def product_scores_reweighted(spark: SparkSession, data_dir: str,
                              rating_weight: float = 0.5,
                              sentiment_weight: float = 0.5) -> DataFrame:
    """Product scores with caller-chosen weights (an even split unless told otherwise)."""
    return scoring.product_scores(_lexicon(spark, data_dir), rating_weight, sentiment_weight)


def master_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean review with its product's and parent's trust scores.

    The narrow scored rows are materialized first, so the raw reviews are
    read and scored once although both the rollup and the row-level join
    use them.
    """
    scored = materialize(_lexicon(spark, data_dir).select(*trust_job.SCORED_COLUMNS))
    return scoring.TrustTables(scored).master_scores()


def top_trusted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest trust score."""
    return scoring.top_trusted_products(product_scores(spark, data_dir))


def top_trusted_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten parent companies with the highest trust score."""
    return scoring.top_trusted_companies(company_scores(spark, data_dir))


def _cached_trust(spark, data_dir):
    rollup = sentiment.cached_score_rollup(_clean(spark, data_dir), _latest(spark, data_dir))
    return scoring.TrustTables.from_rollup(rollup)


def model_sentiment_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product trust scores from cached model scorings instead of the word list."""
    return _cached_trust(spark, data_dir).product_scores()


def model_company_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent-company trust scores from cached model scorings."""
    return _cached_trust(spark, data_dir).company_scores()


# --- reports --------------------------------------------------------------------

def _trust(spark, data_dir):
    return scoring.TrustTables(_lexicon(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top categories of the master rows, counted on the clean rows they map one to one."""
    return reports.top_categories(_clean(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews per star with counts and half-to-even percentages."""
    return reports.rating_distribution(_clean(spark, data_dir))


def product_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows per quarter-star bin of the product trust score."""
    return reports.product_histogram_from_scores(_trust(spark, data_dir).products)


def company_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows per quarter-star bin of the company trust score."""
    return reports.company_histogram_from_scores(_trust(spark, data_dir).companies)


def category_trust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by their reviews' mean product trust score; top fifteen."""
    return reports.category_trust_from_rollup(_trust(spark, data_dir).scored_rollup())


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews and mean rating per calendar year."""
    return reports.yearly_trend(_clean(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews and mean rating per calendar month."""
    return reports.monthly_trend(_clean(spark, data_dir))


def verified_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per verified_purchase value."""
    return reports.verified_ratings(_clean(spark, data_dir))


def category_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word-list sentiment per category and year."""
    return reports.category_sentiment_trend(_lexicon(spark, data_dir))


def vine_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per vine value (invited vs ordinary reviews)."""
    return reports.vine_ratings(_clean(spark, data_dir))


def sentiment_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how far review text sentiment and star ratings disagree."""
    return reports.sentiment_rating_gap(_lexicon(spark, data_dir))


def prolific_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty customers with the most clean reviews and their share."""
    return reports.prolific_reviewers(_clean(spark, data_dir))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the batch job: raw, standardized, US, clean, master."""
    return reports.stage_funnel(read_review_rows(spark, data_dir))


def parent_scores_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company trust averaged over products, beside the review-weighted score."""
    return scoring.TrustTables(_lexicon(spark, data_dir)).parent_scores_by_product()


def product_trust_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's trust score as it stood at the end of every month with reviews."""
    return scoring.product_trust_history(_lexicon(spark, data_dir))


def product_trust_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's title, category, company, star counts and scores, and how certain its score is."""
    columns = ["product_id", "product_title", "product_category", "product_parent", "star_rating", "sentiment_score"]
    return scoring.product_trust_cards(materialize(_lexicon(spark, data_dir).select(*columns)))


def reviewer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each product's score hangs on the one reviewer who moves it most."""
    return scoring.reviewer_influence(_lexicon(spark, data_dir))


def stale_scorings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose text has changed since their stored scoring, to be scored again."""
    seen = spark.read.parquet(f"{data_dir}/review_scored_texts.parquet")
    return sentiment.stale_scorings(_clean(spark, data_dir), _latest(spark, data_dir), seen)


# --- whole jobs and publishing ---------------------------------------------------

def review_trust_job(spark: SparkSession, data_dir: str,
                     config: trust_job.TrustJobConfig = None) -> DataFrame:
    """Run the batch job with the word-list scorer; return the published master rows."""
    result = trust_job.review_trust_job(read_review_rows(spark, data_dir),
                                        read_sentiment_terms(spark, data_dir), config)
    return result.master


def cached_trust_job(spark: SparkSession, data_dir: str,
                     config: trust_job.TrustJobConfig = None) -> DataFrame:
    """Run the batch job with sentiment from the scorer cache; return the master rows.

    Publishes into ``cached_trust_scores`` unless told otherwise, so its tables
    never replace those of the word-list job.
    """
    config = config or trust_job.TrustJobConfig(namespace=CACHED_NAMESPACE)
    result = trust_job.cached_trust_job(read_review_rows(spark, data_dir),
                                        read_review_logits(spark, data_dir), config)
    return result.master


def trust_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on stored model scorings; all its reports and the funnel as one table."""
    config = trust_job.TrustJobConfig(namespace=REPORT_NAMESPACE)
    return trust_job.report_measures(trust_job.cached_trust_job(
        read_review_rows(spark, data_dir), read_review_logits(spark, data_dir), config))


def trained_model_trust_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job with a sentiment model learned from the reviews; every
    clean review with its sentiment and trust scores."""
    config = trust_job.TrustJobConfig(namespace=TRAINED_NAMESPACE)
    trust = trust_job.trained_trust_job(read_review_rows(spark, data_dir), config).trust
    return trust.reviews_with_scores(
        ["review_id", "product_id", "product_parent", "star_rating", "sentiment_score", "sentiment_status"],
        config.rows_per_task)


def model_trust_job(spark: SparkSession, data_dir: str, loader,
                    config: trust_job.TrustJobConfig = None, batch_size: int = 64) -> DataFrame:
    """Run the batch job with live inference by the model that ``loader`` builds on
    the workers; return the master rows."""
    config = config or trust_job.TrustJobConfig(namespace=MODEL_NAMESPACE)

    def scorer(clean):
        return model_sentiment(clean, loader, batch_size=batch_size, status_output="sentiment_status")

    return trust_job.run_trust_job(read_review_rows(spark, data_dir), scorer, config).master


def publish_master(spark: SparkSession, data_dir: str,
                   namespace: str = MASTER_ONLY_NAMESPACE) -> DataFrame:
    """Write master_trust_score (replacing earlier contents) and return it read back."""
    return trust_job.publish_master(spark, master_scores(spark, data_dir), namespace)


def publish_tables(spark: SparkSession, data_dir: str,
                   config: trust_job.TrustJobConfig = None) -> DataFrame:
    """Write the four output tables and return their row counts."""
    config = config or trust_job.TrustJobConfig(namespace=ALL_TABLES_NAMESPACE)
    result = trust_job.review_trust_job(read_review_rows(spark, data_dir),
                                        read_sentiment_terms(spark, data_dir), config)
    return result.table_counts()


# --- landed files ------------------------------------------------------------------

def tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files parsed with the CSV reader's default double-quote handling."""
    return landing.parse_review_lines(read_landed_lines(spark, data_dir), quoted=True)


def tsv_scan_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines parsed as unquoted tab-separated reviews, with file and line."""
    return landing.parse_review_lines(read_landed_lines(spark, data_dir), quoted=False)


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: header validity and counts of data, short and long lines."""
    return landing.header_check(read_landed_lines(spark, data_dir))


def landing_batch_load(spark: SparkSession, data_dir: str,
                       namespace: str = LANDING_NAMESPACE) -> DataFrame:
    """All landed files parsed, standardized and cleaned together; written as review_master."""
    return landing_jobs.landing_batch_load(read_landed_lines(spark, data_dir), namespace)


def review_master_merge(spark: SparkSession, data_dir: str,
                        namespace: str = None) -> DataFrame:
    """Landed files upserted by review id (latest delivery wins), then cleaned.

    A later run applies only the files that are new in ``data_dir``: unless a
    namespace is given, each folder keeps its merged set in one of its own.
    """
    namespace = namespace or f"{MERGE_NAMESPACE}_{crc32(data_dir.encode()):08x}"
    return landing_jobs.review_master_merge(read_landed_lines(spark, data_dir), namespace)


def landing_trust_refresh(spark: SparkSession, data_dir: str, namespace: str = None) -> DataFrame:
    """Landed files applied to the reviews held so far: each product's score before and after."""
    namespace = namespace or f"{REFRESH_NAMESPACE}_{crc32(data_dir.encode()):08x}"
    terms = read_sentiment_terms(spark, data_dir)
    return trust_refresh.landing_trust_refresh(
        read_review_rows(spark, data_dir), read_landed_lines(spark, data_dir), trust_job.lexicon_scorer(terms),
        trust_job.TrustJobConfig(namespace=namespace), scorer=fingerprint(terms))


def landing_line_quarantine(spark: SparkSession, data_dir: str, namespace: str = LANDING_NAMESPACE) -> DataFrame:
    """Landed lines that loading cuts, pads or skips, kept as ``line_quarantine`` beside ``review_master``."""
    return publish_table(landing.damaged_lines(read_landed_lines(spark, data_dir)), "line_quarantine", namespace)


# --- versions and reused stages -------------------------------------------------------

def _new_folder(spark: SparkSession, namespace: str) -> str:
    """A folder that nothing has used yet, beside the tables of a namespace."""
    ensure_namespace(spark, namespace)
    return table_location(spark, namespace, f"run-{uuid4().hex}")


def versioned_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trust tables of the held reviews as one version and those after the landed files as the next.

    Returns the rows of every table in both versions, read back once both are there.
    """
    snapshots = Snapshots(spark, _new_folder(spark, VERSIONS_NAMESPACE))
    scorer = trust_job.lexicon_scorer(read_sentiment_terms(spark, data_dir))
    held = _std(spark, data_dir).select(*REVIEW_COLUMNS)
    versioned_jobs.publish_version(snapshots, held, scorer)
    before = held.select(*[F.lit(None).cast(kind).alias(name) for name, kind in
                           zip(landing_jobs.ARRIVAL, ("timestamp", "string", "long"))], *REVIEW_COLUMNS)
    landed = landing_jobs.arrived_reviews(read_landed_lines(spark, data_dir))
    refreshed = landing_jobs.current_reviews(before.unionByName(landed)).select(*REVIEW_COLUMNS)
    versioned_jobs.publish_version(snapshots, refreshed, scorer)
    counts = [snapshots.read(table, version).agg(F.count("*").alias("row_count")).select(
        F.lit(version.number).alias("version"), F.lit(table).alias("table_name"), "row_count")
        for version in snapshots.versions() for table in trust_job.OUTPUT_TABLES]
    return reduce(DataFrame.unionByName, counts)


def resumable_trust_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four runs of the resumable job, with the stages that each reused and their rows.

    The first stops after cleaning, the second starts again, the third changes
    nothing and the fourth weighs ratings and sentiment alike.
    """
    folder = _new_folder(spark, STAGES_NAMESPACE)
    raw, terms = read_review_rows(spark, data_dir), read_sentiment_terms(spark, data_dir)
    runs = [{"stop_after": "clean_reviews"}, {}, {}, {"rating_weight": 0.5, "sentiment_weight": 0.5}]
    found = [stage.rows.agg(F.count("*").alias("row_count")).select(
        F.lit(k).alias("run"), F.lit(stage.name).alias("stage"), F.lit(stage.status).alias("status"), "row_count")
        for k, options in enumerate(runs, 1)
        for stage in versioned_jobs.resumable_trust_job(raw, terms, folder, **options)]
    return reduce(DataFrame.unionByName, found)
