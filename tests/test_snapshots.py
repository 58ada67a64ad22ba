"""Versions of tables, state that outlives a session's catalog, and stages that are reused."""

import datetime

import pytest
from pyspark.sql import functions as F

from starlens.plans import folder_jobs, landing_jobs, trust_refresh, versioned_jobs
from starlens.plans.trust_job import OUTPUT_TABLES, TrustJobConfig, lexicon_scorer
from starlens.schema import REVIEW_COLUMNS, REVIEW_HEADER
from starlens.sources.reviews import read_landed_lines, read_review_rows, read_sentiment_terms
from starlens.sources.snapshots import Snapshots, fingerprint

from .compare import assert_same_rows
from .conftest import data_root


class Stopped(Exception):
    """What ends a publication in these tests."""


def _forget_tables(spark, namespace):
    """Leave the stored files but empty the catalog, as for a new session with a catalog in memory."""
    for row in spark.sql(f"SHOW TABLES IN {namespace}").collect():
        spark.sql(f"DROP TABLE {namespace}.{row['tableName']}")


def test_a_stopped_publication_leaves_the_last_version(spark, tmp_path):
    d = f"{data_root()}/odd"
    snapshots, scorer = Snapshots(spark, str(tmp_path)), lexicon_scorer(read_sentiment_terms(spark, d))
    assert snapshots.latest() is None
    held = folder_jobs.standardize_reviews(spark, d).select(*REVIEW_COLUMNS)
    first = versioned_jobs.publish_version(snapshots, held, scorer)
    counts = {name: snapshots.read(name).count() for name in OUTPUT_TABLES}
    assert counts["review_master"] == counts["master_trust_score"] > 0

    for last in OUTPUT_TABLES:
        publication = snapshots.begin()

        def write(df, table):
            rows = publication.write(df, table)
            if table == last:
                raise Stopped
            return rows

        with pytest.raises(Stopped):
            versioned_jobs.score_reviews(held.limit(5), scorer, TrustJobConfig(sink=write))
        assert snapshots.latest().attempt == first.attempt
    assert {name: snapshots.read(name).count() for name in OUTPUT_TABLES} == counts

    second = versioned_jobs.publish_version(snapshots, held.where(F.col("product_id") < "P"), scorer)
    assert (second.number, [v.number for v in snapshots.versions()]) == (2, [1, 2])
    assert {name: snapshots.read(name, 1).count() for name in OUTPUT_TABLES} == counts


def test_parts_and_carried_tables(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path / "with space"))
    one, two = spark.range(3), spark.range(5, 7)
    start = snapshots.begin("a")
    start.write(one, "numbers")
    start.write(one.limit(0), "nothing")
    start.commit()
    step = snapshots.begin("b")
    step.carry(snapshots.latest(), "numbers")
    assert step.write(two, "numbers").count() == 2
    step.commit()
    assert sorted(r[0] for r in snapshots.read("numbers").collect()) == [0, 1, 2, 5, 6]
    assert snapshots.read("numbers", 1).count() == 3 and snapshots.read("nothing", 1).columns == ["id"]
    assert snapshots.latest("a").number == 1 and snapshots.latest("c") is None


def test_fingerprint_follows_the_rows(spark):
    rows = [(1, None, "a"), (2, "b", None), (2, "b", None)]
    schema = "k int, x string, y string"

    def of(found):
        return fingerprint(spark.createDataFrame(found, schema).repartition(2))

    assert of(rows) == of(rows[::-1])
    changed = [rows[:2], [*rows, rows[0]], [(1, "a", None), *rows[1:]], [(1, "", "a"), *rows[1:]], []]
    assert len({of(rows), *map(of, changed)}) == 6


def test_merged_files_outlive_the_session(spark):
    d, namespace = f"{data_root()}/odd", "merge_sessions_test"
    lines = read_landed_lines(spark, d)
    half = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()][::2]
    landing_jobs.review_master_merge(lines.where(F.col("file_name").isin(half)), namespace)
    _forget_tables(spark, namespace)
    rest = landing_jobs.review_master_merge(lines.where(~F.col("file_name").isin(half)), namespace)
    assert_same_rows(rest, landing_jobs.REVIEW_MASTER_MERGE_SQL, d)


def test_scorer_cache_outlives_the_session(spark):
    d, namespace = f"{data_root()}/odd", "backlog_sessions_test"
    assert folder_jobs.backlog_scoring(spark, d, namespace).count() > 0
    _forget_tables(spark, namespace)
    assert folder_jobs.backlog_scoring(spark, d, namespace).count() == 0


def test_refresh_scores_only_new_texts(spark):
    d = f"{data_root()}/odd"
    raw, lines, terms = read_review_rows(spark, d), read_landed_lines(spark, d), read_sentiment_terms(spark, d)
    config, scored = TrustJobConfig(namespace="refresh_deltas_test"), []

    def scorer(clean):
        scored.append(clean.count())
        return lexicon_scorer(terms)(clean)

    files = [r[0] for r in lines.select("file_name", "arrived_at").distinct().orderBy("arrived_at").collect()]
    # The latest files first, so that later runs bring files that arrived before.
    trust_refresh.landing_trust_refresh(raw, lines.where(F.col("file_name").isin(files[len(files) // 2:])), scorer, config)
    assert len(scored) == 2
    _forget_tables(spark, config.namespace)
    found = trust_refresh.landing_trust_refresh(raw, lines, scorer, config)
    assert len(scored) == 3 and scored[2] < scored[0]
    assert_same_rows(found, landing_jobs.LANDING_TRUST_REFRESH_SQL, d)
    # Nothing new: nothing is scored.
    again = trust_refresh.landing_trust_refresh(raw, lines, scorer, config)
    assert len(scored) == 3
    assert_same_rows(again, landing_jobs.LANDING_TRUST_REFRESH_SQL, d)
    # Other reviews to begin with: everything is scored.
    trust_refresh.landing_trust_refresh(raw.limit(50), lines, scorer, config)
    assert len(scored) == 5


def test_damaged_lines(spark):
    day, full = datetime.datetime(2015, 1, 1), "\t".join("x" * 15)
    rows = [("a", 1, REVIEW_HEADER), ("a", 2, full), ("a", 3, full + "\t"), ("a", 4, "x\ty"), ("a", 5, ""),
            ("b", 1, full), ("b", 2, " "), ("c", 1, "")]
    lines = spark.createDataFrame([(name, k, day, line) for name, k, line in rows],
                                  "file_name string, line_no bigint, arrived_at timestamp, line string")
    found = folder_jobs.landing.damaged_lines(lines)
    assert sorted((r[0], r[1], r["field_count"], r["reason"]) for r in found.collect()) == [
        ("a", 3, 16, "long"), ("a", 4, 2, "short"), ("b", 1, 15, "not_header"), ("b", 2, 1, "short"), ("c", 1, 1, "not_header")]


def test_stages_are_reused_until_their_inputs_change(spark, tmp_path):
    d = f"{data_root()}/odd"
    raw, terms = read_review_rows(spark, d), read_sentiment_terms(spark, d)

    def run(reviews=raw, words=terms, **options):
        return versioned_jobs.resumable_trust_job(reviews, words, str(tmp_path), **options)

    assert [s.status for s in run(stop_after="lexicon_sentiment")] == ["computed"] * 2
    stages = run()
    assert [s.status for s in stages] == ["reused"] * 2 + ["computed"] * 3
    assert_same_rows(stages[-1].rows, folder_jobs.scoring.MASTER_SCORES_SQL, d)
    assert [s.status for s in run(raw.repartition(5))] == ["reused"] * 5
    assert [s.status for s in run(words=terms.where("lang = 'en'"))] == ["reused"] + ["computed"] * 4
    assert [s.status for s in run(raw.limit(100), stop_after="clean_reviews")] == ["computed"]


def test_a_publication_reads_no_more_records_as_versions_add_up(spark, tmp_path, monkeypatch):
    frame, rows, needed = type(spark.range(1)), [], []
    collect = frame.collect

    def counted(df):
        found = collect(df)
        rows.append(len(found))
        return found

    monkeypatch.setattr(frame, "collect", counted)
    for number in range(1, 7):
        rows.clear()
        step = Snapshots(spark, str(tmp_path)).begin()
        step.write(spark.range(number), "numbers")
        assert step.commit().number == number
        needed.append(sum(rows))
    assert needed[-1] == needed[1]
    assert Snapshots(spark, str(tmp_path)).read("numbers").count() == 6
    assert Snapshots(spark, str(tmp_path)).read("numbers", 3).count() == 3
