"""Materializing an intermediate result once so several outputs reuse it.

When the session names a shared checkpoint folder (``spark.checkpoint.dir``,
which the cluster points at reliable storage), the rows are checkpointed
there: the lineage is cut and a lost executor costs no recomputation of the
upstream work. Without one, the rows are persisted in memory and on disk,
which keeps the lineage so lost blocks are recomputed.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def _context(spark):
    """The SparkContext of a classic session; None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_dir(spark) -> str | None:
    """The shared checkpoint folder of the session, or None."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = _context(spark)
    return sc.getCheckpointDir() if sc is not None else None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the stored rows."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        sc = _context(spark)
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
