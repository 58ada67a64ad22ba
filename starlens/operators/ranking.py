"""Top rows by a score, where scores that nearly agree count as tied."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scores this close, directly or through others between them, are tied.
TIE_TOLERANCE = 1e-9


def top_ranked(df: DataFrame, score: str, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the highest ``score``, ties broken by the smallest ``key``, with their ``rank``.

    Only rows that reach the n-th highest score within the tolerance can
    qualify, and of equal scores only those with the ``n`` smallest keys, so
    the rows ranked together stay few. Rows without a score come last.
    """
    scored = df.withColumn("_score", F.coalesce(F.col(score), F.lit(float("-inf"))))
    cut = scored.orderBy(F.col("_score").desc()).limit(n).agg(F.min("_score")).scalar()
    equal = Window.partitionBy("_score").orderBy(key)
    near = (scored.where(F.col("_score") >= cut - TIE_TOLERANCE)
            .withColumn("_nth", F.row_number().over(equal)).where(F.col("_nth") <= n))
    falling = Window.orderBy(F.col("_score").desc())
    gap = F.coalesce(F.lag("_score").over(falling) - F.col("_score") > TIE_TOLERANCE, F.lit(False))
    tied = near.withColumn("_gap", gap.cast("int")).withColumn("_tie", F.sum("_gap").over(falling))
    rank = F.row_number().over(Window.orderBy("_tie", key)).cast("int")
    return (tied.withColumn("rank", rank).where(F.col("rank") <= n).orderBy("rank")
            .drop("_score", "_nth", "_gap", "_tie"))
