"""Vote fences, clipping and the quality checks on small literal inputs."""

import pytest

from starlens.operators.quality import (
    clean_reviews,
    clip_at_fences,
    reject_quarantine,
    vote_fences,
    vote_fences_approx,
)
from starlens.operators.standardize import standardize_reviews
from starlens.schema import RAW_REVIEW_SCHEMA, REVIEW_COLUMNS


def _us(spark, values):
    rows = [("US", v, v) for v in values]
    return spark.createDataFrame(rows, "marketplace string, helpful_votes int, total_votes int")


@pytest.mark.parametrize("values,q1,q3,fence", [
    ([1, 2, 3, 4], 1, 3, 6.0),
    ([0, 0, 1, 1, 2, 3, 4, 100], 0, 3, 7.5),
    ([0, 0, 0, 0, 9], 0, 0, 0.0),
    ([5], 5, 5, 5.0),
    ([None, 2, None, 1], 1, 2, 3.5),
    ([-2_000_000_000, 2_000_000_000], -2_000_000_000, 2_000_000_000, 8_000_000_000.0),
])
def test_exact_fences(spark, values, q1, q3, fence):
    for approx in (False, True):
        f = (vote_fences_approx if approx else vote_fences)(_us(spark, values))
        got = {r["column_name"]: r for r in f.collect()}
        assert set(got) == {"helpful_votes", "total_votes"}
        r = got["helpful_votes"]
        assert (r["values"], r["q1"], r["q3"], r["fence"]) == (
            sum(v is not None for v in values), q1, q3, fence)


def test_no_values_give_null_fences(spark):
    f = vote_fences(_us(spark, [None]).where("helpful_votes IS NOT NULL"))
    for r in f.collect():
        assert (r["values"], r["q1"], r["q3"], r["fence"]) == (0, None, None, None)


def test_clip_keeps_rows_nulls_and_negatives(spark):
    us = _us(spark, [0, 0, 1, 1, 2, 3, 4, 100, None, -3])
    out = clip_at_fences(us, vote_fences(us)).collect()
    assert len(out) == 10
    vals = sorted((r["helpful_votes"] for r in out), key=lambda v: (v is None, v))
    assert vals[-1] is None and vals[0] == -3.0
    assert max(v for v in vals if v is not None) == 7.5


def _raw(spark, rows):
    base = dict.fromkeys(REVIEW_COLUMNS)
    full = [dict(base, **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in REVIEW_COLUMNS) for r in full],
                                 RAW_REVIEW_SCHEMA)


def test_fences_count_rows_later_dropped(spark):
    rows = [dict(marketplace="US", product_id="P", star_rating="5", review_date="2015-01-01",
                 helpful_votes=str(v), total_votes="0") for v in (0, 0, 0, 0)]
    rows.append(dict(marketplace="US", product_id="P", star_rating="5", review_date="bad",
                     helpful_votes="9", total_votes="0"))
    rows.append(dict(marketplace="US", product_id="P", star_rating="5", review_date="2015-01-01",
                     helpful_votes="9", total_votes="0"))
    clean = clean_reviews(standardize_reviews(_raw(spark, rows))).collect()
    assert len(clean) == 5
    # Over all six US rows q3 is 9, so nothing is clipped; had the row with
    # the bad date been dropped first, q3 would be 0 and the 9 would become 0.
    assert sorted(r["helpful_votes"] for r in clean) == [0.0, 0.0, 0.0, 0.0, 9.0]


def test_quarantine_and_clean_partition_the_rows(spark):
    rows = [
        dict(product_id=None, marketplace="US"),
        dict(product_id="P", marketplace="us", review_date="2015-01-01", star_rating="3"),
        dict(product_id="P", marketplace="US", review_date="2015-02-30", star_rating="3"),
        dict(product_id="P", marketplace="US", review_date="2015-01-01", star_rating="x"),
        dict(product_id="P", marketplace="US", review_date="2015-01-01", star_rating="0"),
    ]
    raw = _raw(spark, rows)
    reasons = [r["reason"] for r in reject_quarantine(raw).collect()]
    assert reasons == ["no_product_id", "not_us", "bad_date", "bad_rating"]
    assert clean_reviews(standardize_reviews(raw)).count() == 1


def test_approx_fences_within_rank_error(spark):
    """q1/q3 must be column values whose rank is within ceil(N/10000) of the exact position."""
    import math

    from starlens.operators.quality import us_rows
    from starlens.sources.reviews import read_review_rows

    from .conftest import data_root

    std = standardize_reviews(read_review_rows(spark, f"{data_root()}/sf0.01"))
    us = us_rows(std)
    approx = {r["column_name"]: r for r in vote_fences_approx(us).collect()}
    for col in ("helpful_votes", "total_votes"):
        values = sorted(r[0] for r in us.select(col).where(f"{col} IS NOT NULL").collect())
        n = len(values)
        slack = math.ceil(0.0001 * n)
        got = approx[col]
        assert got["values"] == n
        for q, p in (("q1", 0.25), ("q3", 0.75)):
            pos = math.ceil(p * n)
            allowed = {values[i - 1] for i in range(max(1, pos - slack), min(n, pos + slack) + 1)}
            assert got[q] in allowed
        assert got["fence"] == got["q3"] + 1.5 * (got["q3"] - got["q1"])


def test_approx_clean_matches_exact_when_fences_agree(spark):
    from starlens.operators.quality import us_rows
    from starlens.sources.reviews import read_review_rows

    from .conftest import data_root

    for scale in ("sf0.01", "odd"):
        std = standardize_reviews(read_review_rows(spark, f"{data_root()}/{scale}"))
        exact_f = {r["column_name"]: r["fence"] for r in vote_fences(us_rows(std)).collect()}
        approx_f = {r["column_name"]: r["fence"] for r in vote_fences_approx(us_rows(std)).collect()}
        exact = clean_reviews(std).collect()
        approx = clean_reviews(std, exact=False).collect()
        assert len(exact) == len(approx)
        if exact_f == approx_f:
            assert sorted(map(tuple, exact), key=repr) == sorted(map(tuple, approx), key=repr)
        else:
            def strip(rows):
                return sorted((r[:8] + r[10:] for r in map(tuple, rows)), key=repr)

            assert strip(exact) == strip(approx)
