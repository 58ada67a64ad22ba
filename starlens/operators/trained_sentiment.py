"""A five-class sentiment model learned from the reviews' own texts and stars.

Words are hashed to features and a multinomial logistic regression learns the
star rating from them, all in Spark's own machine learning library. Texts fall
into groups by their hash, and each group has a model of its own that is trained
on all the other groups. A text is scored by its group's model, so no score comes
from a model that has seen the text, and equal texts get equal scores.
"""

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.sentiment import prepared_text
from starlens.operators.sentiment import WORD_PATTERN, sentiment_from_logits

STARS = (1, 2, 3, 4, 5)
GROUPS = 2
FEATURES = 1 << 15


def _group(text: str, groups: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(groups))


def _with_features(rows: DataFrame, text: str) -> DataFrame:
    words = RegexTokenizer(pattern=WORD_PATTERN, gaps=False, inputCol="_text", outputCol="_words")
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_words", outputCol="_features")
    known = rows.withColumn("_text", F.coalesce(text, F.lit("")))
    return hashed.transform(words.transform(known)).drop("_text", "_words")


@dataclass(frozen=True)
class TrainedSentiment:
    """One classifier for each group of texts; ``models[k]`` has not seen group k."""

    models: tuple

    def with_logits(self, rows: DataFrame, text: str = "review_body", output: str = "logits") -> DataFrame:
        """``rows`` plus five logits for 1 to 5 stars; NULL for a NULL or empty text."""
        scored, raw = _with_features(rows, text), []
        for k, model in enumerate(self.models):
            raw.append(f"_raw_{k}")
            model = model.setRawPredictionCol(raw[k]).setPredictionCol("").setProbabilityCol("")
            scored = model.transform(scored)
        group = _group(text, len(self.models))
        logits = F.coalesce(*[F.when(group == k, vector_to_array(column)) for k, column in enumerate(raw)])
        return scored.withColumn(output, F.when(prepared_text(text, None).isNotNull(), logits)).drop("_features", *raw)

    def save(self, folder: str) -> None:
        """Store the models in a new folder."""
        for k, model in enumerate(self.models):
            model.save(f"{folder}/{len(self.models)}-{k}")

    @staticmethod
    def load(folder: str, groups: int = GROUPS) -> "TrainedSentiment":
        """The models that ``save`` stored."""
        return TrainedSentiment(tuple(LogisticRegressionModel.load(f"{folder}/{groups}-{k}") for k in range(groups)))


def train_sentiment(clean: DataFrame, groups: int = GROUPS, iterations: int = 20,
                    penalty: float = 0.01) -> TrainedSentiment:
    """Learn from every clean row with a non-empty ``review_body`` and its ``star_rating``.

    One empty text for each star joins the training rows, so that a rating no
    review has is improbable rather than impossible. Without any reviews all
    stars are equally likely.
    """
    texts = clean.where(prepared_text("review_body", None).isNotNull()).select("review_body", "star_rating")
    prior = clean.sparkSession.range(1, 6).select(
        F.lit(None).cast("string").alias("review_body"), F.col("id").cast("int").alias("star_rating"))
    rows = _with_features(texts.unionByName(prior), "review_body").select(
        "_features", (F.col("star_rating") - 1).cast("double").alias("label"),
        F.when(F.col("review_body").isNotNull(), _group("review_body", groups)).alias("_group"))
    learner = LogisticRegression(featuresCol="_features", family="multinomial", maxIter=iterations,
                                 regParam=penalty, standardization=False)
    # Every model passes over the rows more than once; their words are found and hashed only the first time.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return TrainedSentiment(tuple(
            learner.fit(rows.where(F.col("_group").isNull() | (F.col("_group") != k))) for k in range(groups)))
    finally:
        rows.unpersist()


def trained_sentiment(clean: DataFrame, model: TrainedSentiment) -> DataFrame:
    """Clean rows plus ``sentiment_score`` and ``sentiment_status`` by a trained model."""
    return sentiment_from_logits(model.with_logits(clean, output="_logits"), "_logits").drop("_logits")
