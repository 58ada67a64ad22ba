"""Trust scores kept current as review files land, by what changes.

The first run scores the reviews held so far and stores them with their rollup:
rows, ratings and sentiments per product, parent and category. Each further run
reads only the new files, scores only their texts, takes the reviews that they
replace out of the rollup and adds the new ones. All scores follow from the rollup.
The fences of the vote columns may move with new files, but no score uses votes.

The state lies in the namespace as versions, so a run that stops anywhere leaves
the last complete one, and a new session finds it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.lineage import materialize
from starlens.operators.quality import clean_reviews
from starlens.operators.scoring import TrustTables, product_scores_from_pairs, score_rollup
from starlens.operators.standardize import standardize_reviews
from starlens.plans.landing_jobs import ARRIVAL, arrived_reviews, current_reviews, merge_latest
from starlens.plans.trust_job import SCORED_COLUMNS, TrustJobConfig, TrustJobResult, add_scores
from starlens.schema import REVIEW_COLUMNS
from starlens.sources.snapshots import Snapshots, Version, fingerprint

STATE = "trust_refresh_state"
ROLLUP_KEYS = ("product_id", "product_parent", "product_category")


def _counts(marketplace: str):
    """Whether a standardized review counts in the scores."""
    return ((F.col("marketplace") == marketplace) & F.col("review_date").isNotNull() & F.col("star_rating").isNotNull())


def _with_sentiment(reviews: DataFrame, score_sentiment, marketplace: str) -> DataFrame:
    """Standardized reviews with ``sentiment_score``, NULL for those that do not count."""
    counts = F.coalesce(_counts(marketplace), F.lit(False))
    columns = [*ARRIVAL, *REVIEW_COLUMNS]
    rest = reviews.where(~counts).select(*columns, F.lit(None).cast("double").alias("sentiment_score"))
    return score_sentiment(reviews.where(counts)).select(*columns, "sentiment_score").unionByName(rest)


def _rollup(reviews: DataFrame, marketplace: str) -> DataFrame:
    return score_rollup(reviews.where(_counts(marketplace)))


def _start(snapshots: Snapshots, raw: DataFrame, score_sentiment, config: TrustJobConfig, source: str) -> Version:
    """The first version: the reviews held so far, scored, and no landed files."""
    start = snapshots.begin(source)
    held = standardize_reviews(raw, config.marketplace).select(
        F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"), *REVIEW_COLUMNS)
    reviews = start.write(_with_sentiment(held, score_sentiment, config.marketplace), "reviews")
    rollup = start.write(_rollup(reviews, config.marketplace), "held_rollup")
    start.write(rollup, "rollup")
    start.write(reviews.select("file_name").limit(0), "files")
    return start.commit()


def _apply(snapshots: Snapshots, state: Version, lines: DataFrame, score_sentiment, config: TrustJobConfig) -> Version:
    """The version after the files that ``state`` does not know; ``state`` itself if there are none."""
    files = lines.select("file_name").distinct().join(snapshots.read("files", state), "file_name", "left_anti")
    files = materialize(files)
    if files.isEmpty():
        return state
    step = snapshots.begin(state.note)
    step.carry(state, "reviews", "held_rollup", "files")
    step.write(files, "files")
    landed = merge_latest(arrived_reviews(lines.join(files, "file_name", "left_semi")))
    added = step.write(_with_sentiment(landed, score_sentiment, config.marketplace), "reviews")

    # Only reviews that share an id with a landed one can be replaced; their texts are not read.
    needed = [*ARRIVAL, "review_id", "marketplace", "review_date", "star_rating", *ROLLUP_KEYS, "sentiment_score"]
    ids = added.where(F.col("review_id").isNotNull()).select("review_id").distinct()
    touched = snapshots.read("reviews", state).select(*needed).join(ids, "review_id", "left_semi").select(*needed)
    before = _rollup(current_reviews(touched), config.marketplace)
    after = _rollup(current_reviews(touched.unionByName(added.select(*needed))), config.marketplace)
    sums = ["n", "rating_sum", "sentiment_sum"]
    removed = before.select(*ROLLUP_KEYS, *[(-F.col(c)).alias(c) for c in sums])
    rollup = snapshots.read("rollup", state).unionByName(after).unionByName(removed).groupBy(*ROLLUP_KEYS).agg(
        *[F.sum(c).alias(c) for c in sums]).where("n > 0")
    step.write(rollup, "rollup")
    return step.commit()


def landing_trust_refresh(raw: DataFrame, lines: DataFrame, score_sentiment, config: TrustJobConfig,
                          scorer: str = "") -> DataFrame:
    """Apply landed files to the reviews held so far and publish all trust tables anew.

    A landed review replaces every held row of its review id; held rows without an
    id stay. Returns each product's clean reviews and score before any file landed
    and after all of them. ``scorer`` names what ``score_sentiment`` depends on: if it
    or the rows of ``raw`` change, everything is scored again.
    """
    spark = raw.sparkSession
    snapshots = Snapshots.in_namespace(spark, config.namespace, STATE)
    source = f"{fingerprint(raw)} {scorer} {config.marketplace}"
    state = snapshots.latest(source) or _start(snapshots, raw, score_sentiment, config, source)
    state = _apply(snapshots, state, lines, score_sentiment, config)

    stored = snapshots.read("reviews", state)
    clean = clean_reviews(current_reviews(stored.drop("sentiment_score")), config.marketplace, config.iqr_multiplier,
                          config.exact_fences)
    result = TrustJobResult({"review_master": config.write(clean.select(*REVIEW_COLUMNS), "review_master")})
    narrow = stored.select(*ARRIVAL, "review_id", "marketplace", *SCORED_COLUMNS)
    scored = materialize(current_reviews(narrow).where(_counts(config.marketplace)).select(*SCORED_COLUMNS))
    weights = config.rating_weight, config.sentiment_weight
    trust = TrustTables(scored, *weights, rollup=snapshots.read("rollup", state))
    add_scores(result, trust, config)

    def columns(scores: DataFrame, when: str) -> DataFrame:
        return scores.select("product_id", F.col("review_count").alias(f"reviews_{when}"),
                             F.col("final_product_score").alias(f"score_{when}"))

    before = columns(product_scores_from_pairs(snapshots.read("held_rollup", state), *weights), "before")
    return before.join(columns(trust.products, "after"), "product_id", "full").select(
        "product_id", F.coalesce("reviews_before", F.lit(0)).alias("reviews_before"),
        F.coalesce("reviews_after", F.lit(0)).alias("reviews_after"), "score_before", "score_after")
