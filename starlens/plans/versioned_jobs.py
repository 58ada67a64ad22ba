"""The trust job with results that outlive a stop: versions published as a whole, and stages that are reused.

* ``publish_version`` runs the job into ``Snapshots``: its tables and reports become
  visible together or not at all.
* ``Stages`` stores each stage's result with a digest of all that it was computed
  from, so that a repeated run computes only what is missing or has changed.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from starlens.operators.quality import clean_reviews
from starlens.operators.scoring import RATING_WEIGHT, SENTIMENT_WEIGHT, TrustTables, master_from_tables
from starlens.operators.sentiment import lexicon_sentiment
from starlens.operators.standardize import standardize_reviews
from starlens.plans.trust_job import TrustJobConfig, score_reviews
from starlens.sources.snapshots import Snapshots, Version, fingerprint

#: Changes with the meaning of a stage's result, so that results of older code are not reused.
STAGE_FORMAT = 1


def publish_version(snapshots: Snapshots, standardized: DataFrame, score_sentiment,
                    config: TrustJobConfig = None) -> Version:
    """Score standardized reviews and publish the four tables and the reports as the next version."""
    publication = snapshots.begin()
    score_reviews(standardized, score_sentiment, replace(config or TrustJobConfig(), sink=publication.write))
    return publication.commit()


@dataclass
class Stage:
    """A finished stage: its rows, whether they were ``computed`` or ``reused``, and the digest of their origin."""

    name: str
    status: str
    rows: DataFrame
    origin: str


class Stages:
    """Results of a job's stages in ``folder``, found again by what they were computed from."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def run(self, name: str, inputs: tuple, compute: Callable[[], DataFrame]) -> Stage:
        """The result of a stage; ``compute`` is called only if none is stored for these inputs.

        ``inputs`` are fingerprints of tables, origins of earlier stages, and parameters.
        """
        origin = sha256(repr((STAGE_FORMAT, name, inputs)).encode()).hexdigest()
        stored = Snapshots(self.spark, f"{self.folder}/{name}")
        version = stored.latest(origin)
        status = "reused" if version else "computed"
        if version is None:
            publication = stored.begin(origin)
            publication.write(compute(), name)
            version = publication.commit()
        return Stage(name, status, stored.read(name, version), origin)


def resumable_trust_job(raw: DataFrame, terms: DataFrame, folder: str, rating_weight: float = RATING_WEIGHT,
                        sentiment_weight: float = SENTIMENT_WEIGHT, stop_after: str = None) -> list[Stage]:
    """The word-list trust job in five stages, each reused from ``folder`` where nothing it needs has changed.

    Finding out costs one pass over the inputs. ``stop_after`` ends the run after a stage.
    """
    stages, done = Stages(raw.sparkSession, folder), []
    weights = float(rating_weight), float(sentiment_weight)

    def run(name: str, inputs: tuple, compute) -> Stage | None:
        if done and done[-1].name == stop_after:
            return None
        done.append(stages.run(name, inputs, compute))
        return done[-1]

    clean = run("clean_reviews", (fingerprint(raw),), lambda: clean_reviews(standardize_reviews(raw)))
    scored = clean and run("lexicon_sentiment", (clean.origin, fingerprint(terms)),
                           lambda: lexicon_sentiment(clean.rows, terms))
    products = scored and run("product_scores", (scored.origin, weights),
                              lambda: TrustTables(scored.rows, *weights).product_scores())
    companies = products and run("company_scores", (scored.origin, weights),
                                 lambda: TrustTables(scored.rows, *weights).company_scores())
    if companies:
        run("master_scores", (scored.origin, products.origin, companies.origin),
            lambda: master_from_tables(scored.rows, products.rows, companies.rows))
    return done
