"""Profiling checks on small hand-built inputs, against brute-force answers."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlens.operators.profiling import (
    category_variants,
    column_quality_profile,
    duplicate_reviews,
    parent_conflict_components,
    parent_conflicts,
)
from starlens.schema import RAW_REVIEW_SCHEMA, REVIEW_COLUMNS


def _std(spark, pairs):
    return spark.createDataFrame(pairs, "product_id string, product_parent string")


def _components_brute_force(pairs):
    parents_of = {}
    for prod, par in pairs:
        if par is not None:
            parents_of.setdefault(prod, set()).add(par)
    label = {}
    for ps in parents_of.values():
        for p in ps:
            label.setdefault(p, p)
    changed = True
    while changed:
        changed = False
        for ps in parents_of.values():
            m = min(label[p] for p in ps)
            for p in ps:
                if label[p] != m:
                    label[p], changed = m, True
    sizes = {}
    for p, c in label.items():
        sizes[c] = sizes.get(c, 0) + 1
    return {(p, c, sizes[c]) for p, c in label.items() if sizes[c] >= 2}


def test_components_chain_and_nulls(spark):
    pairs = [("A", "p1"), ("A", "p2"), ("B", "p2"), ("B", "p3"), ("C", "p4"), ("C", None),
             ("D", "p5"), ("D", "p6"), ("A", "p1")]
    got = {tuple(r) for r in parent_conflict_components(_std(spark, pairs)).collect()}
    assert got == {("p1", "p1", 3), ("p2", "p1", 3), ("p3", "p1", 3),
                   ("p5", "p5", 2), ("p6", "p5", 2)}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 15)), min_size=1, max_size=40))
def test_components_match_brute_force(spark, edges):
    pairs = [(f"P{a}", f"c{b:02d}") for a, b in edges]
    got = {tuple(r) for r in parent_conflict_components(_std(spark, pairs)).collect()}
    assert got == _components_brute_force(pairs)


def test_parent_conflicts(spark):
    pairs = [("A", "x"), ("A", "y"), ("A", None), ("A", "x"), ("B", "x"), ("B", None)]
    got = [tuple(r) for r in parent_conflicts(_std(spark, pairs)).collect()]
    assert got == [("A", 2, ["x", "y"], 4)]


def test_category_variants(spark):
    cats = ["Books", "books", " BOOKS\t", "Toys", "unknown", "Unknown", "Toys"]
    df = spark.createDataFrame([(c,) for c in cats], "product_category string")
    got = {r["product_category"]: (r["category_key"], r["row_count"])
           for r in category_variants(df).collect()}
    assert got == {"Books": ("books", 1), "books": ("books", 1), " BOOKS\t": ("books", 1),
                   "unknown": ("unknown", 1), "Unknown": ("unknown", 1)}


def test_duplicates_versions(spark):
    base = dict.fromkeys(REVIEW_COLUMNS)
    rows = [dict(base, review_id="R1", total_votes="1"), dict(base, review_id="R1", total_votes="1"),
            dict(base, review_id="R1", total_votes="5"), dict(base, review_id="R2"),
            dict(base, review_id=None), dict(base, review_id=None)]
    df = spark.createDataFrame([tuple(r[c] for c in REVIEW_COLUMNS) for r in rows], RAW_REVIEW_SCHEMA)
    assert [tuple(r) for r in duplicate_reviews(df).collect()] == [("R1", 3, 2)]


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(7)
    pairs = [(f"P{rng.randint(0, 30)}", rng.choice([None, "a", "b", "c", "d"])) for _ in range(300)]
    df = _std(spark, pairs)
    one = {tuple(r) for r in parent_conflict_components(df.coalesce(1)).collect()}
    many = {tuple(r) for r in parent_conflict_components(df.repartition(13, F.rand(3))).collect()}
    assert one == many


def test_components_long_chain(spark):
    # Parents c00 - c01 - ... - c39 linked in a chain through products P0..P38.
    pairs = []
    for i in range(39):
        pairs += [(f"P{i}", f"c{i:02d}"), (f"P{i}", f"c{i + 1:02d}")]
    got = {tuple(r) for r in parent_conflict_components(_std(spark, pairs)).collect()}
    assert got == {(f"c{i:02d}", "c00", 40) for i in range(40)}


def test_column_profile_by_hand(spark):
    rows = [dict(star_rating="5", total_votes="12,000", review_date="2015-06-01", product_title="  "),
            dict(star_rating="five", total_votes="NaN", review_date="2011-02-30", product_title=""),
            dict(star_rating=" 4 ", helpful_votes="-3", review_date=" ", product_title="a title"), {}]
    raw = spark.createDataFrame([tuple(r.get(c) for c in REVIEW_COLUMNS) for r in rows], RAW_REVIEW_SCHEMA)
    found = {r["column_name"]: tuple(r)[1:] for r in column_quality_profile(raw).collect()}
    # rows, NULLs, blanks, unparsable values
    expected = {"star_rating": (4, 1, 0, 1), "total_votes": (4, 2, 0, 2), "helpful_votes": (4, 3, 0, 0),
                "review_date": (4, 1, 1, 2), "product_title": (4, 1, 2, 0)}
    assert found == {c: expected.get(c, (4, 4, 0, 0)) for c in REVIEW_COLUMNS}
