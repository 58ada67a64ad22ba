"""Session settings the jobs are designed for.

The caller owns the session; these are recommendations, applied only by
``build_session`` (used by the command line) and never forced on a session
a caller passes in.
"""

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and shuffles from runtime sizes: it turns
# joins with a small side into broadcasts, splits skewed partitions (a review
# id or product holding a large share of rows), and merges small shuffle
# partitions. Partition sizes target about 128 MB so tasks fit executor memory.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    # Checkpointed intermediates (scored reviews, rollups) are removed from
    # the shared checkpoint folder once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "starlens", master: str = None,
                  extra: dict = None) -> SparkSession:
    """A session with the recommended settings (plus ``extra``), created or reused."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
