"""The bucket index of exact duplicates: splits, chains of equal hashes, and later loads."""

import collections

from pyspark.sql import functions as F

from starlens.llm.exact_dedup import exact_duplicates, known_texts

SCHEMA = "doc_id long, text string, bucket string"
TEXTS = [f"text  {k % 40}" for k in range(100)] + [None, "", " ", None]


def test_full_buckets_split(spark, tmp_path):
    docs = spark.createDataFrame([(k, text, None) for k, text in enumerate(TEXTS)], SCHEMA)
    assert exact_duplicates(docs, 3, str(tmp_path / "index")).where("kept").count() == 42
    held = spark.read.parquet(str(tmp_path / "index" / "buckets")).groupBy("bucket").count().collect()
    assert sum(row["count"] for row in held) == 42 and max(row["count"] for row in held) <= 3
    prefixes = [f"{row['bucket']:b}"[1:] for row in held]
    assert len({len(prefix) for prefix in prefixes}) > 1
    assert not any(a != b and a.startswith(b) for a in prefixes for b in prefixes)


def test_texts_with_equal_hashes_form_chains(spark, tmp_path):
    docs = spark.createDataFrame([(k, text, None) for k, text in enumerate(TEXTS)], SCHEMA)

    def two_values(text):
        return F.shiftleft((F.length(text) % 2).cast("long"), 63)

    found = exact_duplicates(docs, 2, str(tmp_path / "index"), two_values).collect()
    groups = collections.defaultdict(list)
    for k, text in enumerate(TEXTS):
        groups[" ".join((text or "").split()) or (text or "")].append(k)
    want = {k: (min(ids), len(ids)) for ids in groups.values() for k in ids}
    assert {row["doc_id"]: (row["keep_id"], row["group_size"]) for row in found} == want
    assert spark.read.parquet(str(tmp_path / "index" / "buckets")).select("key_hash").distinct().count() == 2


def test_later_loads_find_their_texts(spark, tmp_path):
    first = spark.createDataFrame([(7, "a b", None), (3, "a  b", None), (None, "no id", None), (5, None, None)], SCHEMA)
    exact_duplicates(first, 1, str(tmp_path / "index"))
    later = spark.createDataFrame([(10, "a\tb", "x"), (11, "a c", "x"), (12, "no id", None), (13, "", None),
                                   (13, "", None), (None, "A b", None)], SCHEMA)
    found = [tuple(row) for row in known_texts(later, str(tmp_path / "index")).collect()]
    assert sorted(found, key=str) == sorted([(10, True, 3), (11, False, None), (12, True, None), (13, True, 5),
                                             (13, True, 5), (None, False, None)], key=str)
    exact_duplicates(first.limit(0), folder=str(tmp_path / "none"))
    assert known_texts(later, str(tmp_path / "none")).where("known").count() == 0
