"""Publishing replaces earlier contents, also over what an earlier session left."""

import os

from starlens.sources.sinks import publish_table, table_location


def test_publish_replaces(spark):
    first = publish_table(spark.range(5), "t_replace", "sink_test")
    assert first.count() == 5
    again = publish_table(spark.range(3), "t_replace", "sink_test")
    assert again.count() == 3


def test_publish_over_stale_folder(spark):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS sink_stale")
    loc = table_location(spark, "sink_stale", "t").replace("file:", "")
    os.makedirs(loc, exist_ok=True)
    with open(os.path.join(loc, "leftover.parquet"), "w") as f:
        f.write("not parquet")
    assert publish_table(spark.range(4), "t", "sink_stale").count() == 4
