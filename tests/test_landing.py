"""Landed files: line parsing, the file reader, header checks, batch load and merge."""

import datetime
import os

from pyspark.sql import functions as F

from starlens.plans.landing_jobs import landing_batch_load, review_master_merge
from starlens.schema import REVIEW_COLUMNS, REVIEW_HEADER
from starlens.sources.landing import header_check, parse_review_lines, read_landed_files
from starlens.sources.reviews import read_review_tsv

T0 = datetime.datetime(2016, 1, 1)


def _lines(spark, files):
    rows = []
    for i, (name, lines) in enumerate(files):
        for n, line in enumerate(lines, start=1):
            rows.append((name, n, T0 + datetime.timedelta(days=i), line))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp, line string")


def _review(**fields):
    return "\t".join(fields.get(c, "") or "" for c in REVIEW_COLUMNS)


def test_unquoted_and_quoted_line_rules(spark):
    lines = ["1\t\"open quote\tz", "2\t\tz", "3\tshort", "4\tx\ty" + "\tf" * 12 + "\textra", "5\t\"ok\"\tz"]
    df = _lines(spark, [("f.tsv", [REVIEW_HEADER, *lines, ""])])
    plain = {r["line_no"]: r for r in parse_review_lines(df).collect()}
    assert len(plain) == 5
    assert (plain[2]["marketplace"], plain[2]["customer_id"], plain[2]["review_id"]) == ("1", '"open quote', "z")
    assert (plain[3]["customer_id"], plain[3]["review_id"]) == (None, "z")
    assert (plain[4]["customer_id"], plain[4]["review_id"]) == ("short", None)
    assert plain[5]["review_date"] == "f"
    assert plain[6]["customer_id"] == '"ok"'
    quoted = {r["line_no"]: r for r in parse_review_lines(df, quoted=True).collect()}
    assert (quoted[2]["customer_id"], quoted[2]["review_id"]) == ("open quote\tz", None)
    assert quoted[6]["customer_id"] == "ok"


def test_header_check(spark):
    files = [("good.tsv", [REVIEW_HEADER, "a\tb", "", "\t".join(["x"] * 16)]),
             ("nohead.tsv", ["US\tx", "\t".join(["x"] * 15)]),
             ("empty.tsv", [REVIEW_HEADER])]
    got = {r["file_name"]: r for r in header_check(_lines(spark, files)).collect()}
    g = got["good.tsv"]
    assert (g["header_ok"], g["line_count"], g["data_rows"], g["short_rows"], g["long_rows"]) == (True, 4, 2, 1, 1)
    assert got["nohead.tsv"]["header_ok"] is False and got["nohead.tsv"]["data_rows"] == 1
    assert got["empty.tsv"]["data_rows"] == 0


def test_file_reader_matches_line_table(spark, scratch_dir):
    root = os.path.join(scratch_dir, "files")
    body = [REVIEW_HEADER, _review(marketplace="US", product_id="P1", review_body='12" screen'), "",
            _review(marketplace="US", product_id="P2")]
    path = os.path.join(root, "landing", "2016", "a.tsv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(body) + "\n")
    lines = read_landed_files(spark, root)
    assert [r["line"] for r in lines.orderBy("line_no").collect()] == body
    assert lines.select("file_name").distinct().first()[0] == "landing/2016/a.tsv"
    parsed = parse_review_lines(lines)
    assert [r["product_id"] for r in parsed.orderBy("line_no").collect()] == ["P1", "P2"]
    # The CSV reader over the same file, unquoted, gives the same review rows.
    by_reader = read_review_tsv(spark, path, quoted=False).collect()
    assert [r["review_body"] for r in by_reader] == ['12" screen', None]


def test_merge_latest_delivery_wins_and_is_incremental(spark, scratch_dir):
    day = "2015-06-01"
    f1 = [REVIEW_HEADER, _review(marketplace="US", review_id="R1", product_id="P", star_rating="3",
                                 total_votes="1", review_date=day),
          _review(marketplace="US", product_id="P", star_rating="4", review_date=day)]
    f2 = [REVIEW_HEADER, _review(marketplace="US", review_id="R1", product_id="P", star_rating="3",
                                 total_votes="5", review_date=day),
          _review(marketplace="US", review_id="R1", product_id="P", star_rating="2",
                  total_votes="7", review_date=day)]
    lines = _lines(spark, [("f1.tsv", f1), ("f2.tsv", f2)])
    all_at_once = review_master_merge(lines, "merge_test_a").collect()
    got = {(r["review_id"], r["file_name"], r["line_no"]) for r in all_at_once}
    assert got == {("R1", "f2.tsv", 3), (None, "f1.tsv", 3)}

    review_master_merge(lines.where(F.col("file_name") == "f1.tsv"), "merge_test_b")
    stepwise = review_master_merge(lines, "merge_test_b").collect()
    assert sorted(map(tuple, stepwise), key=str) == sorted(map(tuple, all_at_once), key=str)
    again = review_master_merge(lines, "merge_test_b").collect()
    assert len(again) == len(all_at_once)


def test_batch_load_fences_over_all_files(spark):
    day = "2015-06-01"
    f1 = [REVIEW_HEADER] + [_review(marketplace="US", product_id="P", star_rating="5",
                                    helpful_votes="0", review_date=day)] * 3
    f2 = [REVIEW_HEADER, _review(marketplace="US", product_id="P", star_rating="5",
                                 helpful_votes="40", review_date=day)]
    out = landing_batch_load(_lines(spark, [("f1.tsv", f1), ("f2.tsv", f2)]), "load_test",
                             publish=False).collect()
    assert len(out) == 4
    assert max(r["helpful_votes"] for r in out) == 0.0


def test_tsv_reader_with_header_names(spark, scratch_dir):
    import pytest

    path = os.path.join(scratch_dir, "named", "part.tsv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(REVIEW_HEADER + "\textra\n" + _review(marketplace="US", product_id="P1") + "\tx\n")
    df = read_review_tsv(spark, path, declared_schema=False)
    assert df.columns == [*REVIEW_COLUMNS, "extra"]
    assert df.first()["extra"] == "x"
    bad = os.path.join(scratch_dir, "bad", "part.tsv")
    os.makedirs(os.path.dirname(bad), exist_ok=True)
    with open(bad, "w") as f:
        f.write("marketplace\tproduct_id\nUS\tP1\n")
    with pytest.raises(ValueError, match="lacks columns"):
        read_review_tsv(spark, bad, declared_schema=False)


def test_spread_only_narrow_inputs(spark):
    from starlens.sources.reviews import spread

    parallelism = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == parallelism
    wide = spark.range(0, 100, 1, parallelism * 2)
    assert spread(wide) is wide


def test_windows_line_ends_and_encoded_names(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dos", "landing", "a b+c.tsv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(REVIEW_HEADER + "\r\n" + _review(product_id="P1", review_date="2015-06-01") + "\r\n")
    rows = read_landed_files(spark, os.path.join(scratch_dir, "dos")).orderBy("line_no").collect()
    assert [r["line"] for r in rows] == [REVIEW_HEADER, _review(product_id="P1", review_date="2015-06-01")]
    assert {r["file_name"] for r in rows} == {"landing/a b+c.tsv"}


def test_line_numbers_of_files_read_by_several_tasks(spark, scratch_dir):
    root = os.path.join(scratch_dir, "split")
    os.makedirs(os.path.join(root, "landing", "deep", "er"))
    want = set()
    for name, count in (("deep/er/long.tsv", 5000), ("deep/short.tsv", 3), ("top.tsv", 900)):
        lines = [f"{name} {k}" * (k % 7) for k in range(1, count + 1)]
        with open(os.path.join(root, "landing", name), "w") as f:
            f.write("\n".join(lines) + "\n" * (count % 2))
        # Without a line break at the end, an empty last line is none.
        want |= {(f"landing/{name}", k, line) for k, line in enumerate(lines, 1) if line or k < count or count % 2}
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    spark.conf.set("spark.sql.files.openCostInBytes", 100)
    try:
        lines = read_landed_files(spark, root)
        assert lines.rdd.getNumPartitions() > 3
        assert {(r["file_name"], r["line_no"], r["line"]) for r in lines.collect()} == want
        query = (read_landed_files(spark, root, streaming=True).writeStream.format("parquet")
                 .option("checkpointLocation", os.path.join(root, "state"))
                 .trigger(availableNow=True).start(os.path.join(root, "out")))
        query.awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    streamed = spark.read.parquet(os.path.join(root, "out")).collect()
    assert len(streamed) == len(want) and {(r["file_name"], r["line_no"], r["line"]) for r in streamed} == want


def test_stream_reads_files_that_land_with_an_old_date(spark, scratch_dir):
    root = os.path.join(scratch_dir, "late")
    os.makedirs(os.path.join(root, "landing"), exist_ok=True)

    def load(name, age_days):
        path = os.path.join(root, "landing", name)
        with open(path, "w") as f:
            f.write(REVIEW_HEADER + "\n")
        os.utime(path, (1_500_000_000 - age_days * 86400,) * 2)
        query = (read_landed_files(spark, root, streaming=True).writeStream.format("parquet")
                 .option("checkpointLocation", os.path.join(root, "state"))
                 .trigger(availableNow=True).start(os.path.join(root, "out")))
        query.awaitTermination()

    load("new.tsv", 0)
    load("old.tsv", 30)
    found = spark.read.parquet(os.path.join(root, "out")).select("file_name").distinct().collect()
    assert {r[0] for r in found} == {"landing/new.tsv", "landing/old.tsv"}


def test_merge_resumes_after_a_stop_between_writes(spark, monkeypatch):
    from starlens.plans import landing_jobs

    day = "2015-06-01"
    files = [(f"f{k}.tsv", [REVIEW_HEADER, _review(marketplace="US", review_id=f"R{k}", product_id="P",
                                                   star_rating="3", review_date=day)]) for k in (1, 2)]
    lines = _lines(spark, files)
    want = sorted(map(str, review_master_merge(lines, "merge_stop_all").collect()))
    publish = landing_jobs.publish_table
    for stop in range(3):
        namespace = f"merge_stop_{stop}"
        review_master_merge(lines.where("file_name = 'f1.tsv'"), namespace)
        writes = []

        def failing(df, table, *args, **kwargs):
            if len(writes) == stop:
                raise RuntimeError("stopped")
            writes.append(table)
            return publish(df, table, *args, **kwargs)

        monkeypatch.setattr(landing_jobs, "publish_table", failing)
        try:
            review_master_merge(lines, namespace)
        except RuntimeError:
            pass
        monkeypatch.setattr(landing_jobs, "publish_table", publish)
        assert sorted(map(str, review_master_merge(lines, namespace).collect())) == want
