"""Vote fences that follow landed files, against quartiles of all rows so far."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.schema import REVIEW_COLUMNS, REVIEW_HEADER
from starlens.streaming.landing_stream import run_to_completion
from starlens.streaming.vote_fences import read_vote_fences, running_fences, start_vote_fences


def _line(market, votes, total):
    """A made-up review line; only the columns that matter here are filled."""
    held = {"marketplace": market, "product_id": "P", "helpful_votes": votes, "total_votes": total}
    return "\t".join(held.get(column, "") for column in REVIEW_COLUMNS)


def _want(files, names):
    """(count, q1, q3) of both vote columns after each file."""
    found, so_far = {}, {"helpful_votes": [], "total_votes": []}
    for name in names:
        for market, *votes in files[name]:
            for column, vote in zip(so_far, votes):
                if market == "US" and vote != "x":
                    so_far[column].append(int(vote or 0))
        for column, values in so_far.items():
            values.sort()
            n = len(values)
            found[name, column] = (n, *(values[math.ceil(n * part) - 1] if n else None for part in (0.25, 0.75)))
    return found


def test_fences_follow_the_files_across_a_restart(spark, tmp_path):
    rng = random.Random(8)
    files = {f"landing/{k:02}.tsv": [(rng.choice(["US", "US", "DE"]), rng.choice(["", "x", "0", "3", str(rng.randint(0, 90))]),
                                      str(rng.randint(0, 5000))) for _ in range(rng.randint(1, 60))] for k in range(9)}
    files["landing/00.tsv"], files["landing/04.tsv"] = [("DE", "1", "2")], [("DE", "7", "9")]
    names = sorted(files)
    os.makedirs(tmp_path / "landing")
    for wave in (names[:4], names[4:]):
        for name in wave:
            path = tmp_path / name
            path.write_text("\n".join([REVIEW_HEADER, *(_line(*row) for row in files[name])]) + "\n")
            os.utime(path, (1_500_000_000 + names.index(name),) * 2)
        run_to_completion(start_vote_fences(spark, str(tmp_path), str(tmp_path / "fences"), str(tmp_path / "checkpoint"),
                                            max_files_per_trigger=3))
    found = read_vote_fences(spark, str(tmp_path / "fences")).collect()
    assert {(r["file_name"], r["column_name"]): (r["value_count"], r["q1"], r["q3"]) for r in found} == _want(files, names)
    assert len(found) == 18
    for row in found:
        assert row["fence"] == (None if row["q1"] is None else row["q3"] + 1.5 * (row["q3"] - row["q1"]))


def test_votes_are_kept_over_an_empty_file(spark, tmp_path):
    os.makedirs(tmp_path / "landing")
    for k, votes in enumerate((["1", "2", "3"], None, ["4"])):
        path = tmp_path / "landing" / f"{k}.tsv"
        path.write_text("" if votes is None else "\n".join([REVIEW_HEADER, *(_line("US", v, v) for v in votes)]) + "\n")
        os.utime(path, (1_500_000_000 + k,) * 2)
    run_to_completion(start_vote_fences(spark, str(tmp_path), str(tmp_path / "fences"), str(tmp_path / "checkpoint"),
                                        max_files_per_trigger=1))
    found = read_vote_fences(spark, str(tmp_path / "fences")).where("column_name = 'total_votes'").collect()
    assert {(r["file_name"], r["value_count"], r["q1"], r["q3"]) for r in found} == {
        ("landing/0.tsv", 3, 1, 3), ("landing/2.tsv", 4, 1, 3)}


def test_merged_sketches_stay_within_the_rank_error(spark):
    rows = spark.range(0, 600_000, numPartitions=4).select(
        F.concat(F.lit("f"), F.col("id") % 3).alias("file_name"), F.lit("total_votes").alias("column_name"),
        (F.xxhash64("id") % 1_000_000).alias("value"))
    sketches = rows.groupBy("file_name", "column_name").agg(
        F.count("*").alias("votes"), F.kll_sketch_agg_bigint("value", 65_000).alias("sketch")).withColumn(
        "arrived_at", F.lit("2020-01-01").cast("timestamp"))
    last = running_fences(sketches, None).where("file_name = 'f2'").first()
    values = np.sort(np.array([r[0] for r in rows.select("value").collect()]))
    assert last["votes"] == len(values)
    for quartile, part in ((last["q1"], 0.25), (last["q3"], 0.75)):
        assert np.searchsorted(values, quartile) / len(values) == pytest.approx(part, abs=1e-4)
