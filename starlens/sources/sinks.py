"""Publishing tables into a catalog namespace, replacing earlier contents."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_NAMESPACE = "trust_scores"
DEFAULT_FORMAT = "parquet"


def qualified(namespace: str, table: str) -> str:
    """``namespace.table``; the namespace may be ``schema`` or ``catalog.schema``."""
    return f"{namespace}.{table}" if namespace else table


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")


def table_location(spark: SparkSession, namespace: str, table: str) -> str | None:
    """Storage folder of ``table``: a sub-folder of the namespace's location,
    or None when the catalog reports no location for the namespace."""
    if not namespace:
        return None
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE NAMESPACE {namespace}").collect()}
    location = info.get("Location")
    return f"{location.rstrip('/')}/{table}" if location else None


def publish_table(df: DataFrame, table: str, namespace: str = DEFAULT_NAMESPACE,
                  fmt: str = DEFAULT_FORMAT, partition_by=None,
                  location: str = None) -> DataFrame:
    """Write ``df`` as ``namespace.table``, replacing earlier contents, and read it back.

    The table's data sits at ``location`` (by default a folder named after
    the table inside the namespace's location), so a rerun in a new session
    replaces what an earlier session left there instead of failing on it.
    Unpartitioned unless ``partition_by`` names columns. ``fmt`` is any
    table format the session knows (Parquet by default; Delta where its
    library is installed).
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    path = location or table_location(spark, namespace, table)
    writer = df.write.format(fmt).mode("overwrite")
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return spark.table(name)


def stored_table(spark: SparkSession, table: str, namespace: str, fmt: str = DEFAULT_FORMAT) -> DataFrame | None:
    """``namespace.table`` as this or an earlier session left it; None if there is none.

    A session whose catalog lives in memory does not know the tables of earlier
    ones, so their location counts. A table found there is entered in the catalog.
    """
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    if not spark.catalog.tableExists(name):
        path = table_location(spark, namespace, table)
        try:
            if path is None or not spark.read.format(fmt).load(path).columns:
                return None
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise
        spark.catalog.createTable(name, path, fmt)
    return spark.table(name)
