"""Source differences, vector clusters and word-level BPE against brute force.

All texts and vectors are made up for these tests.
"""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from starlens.llm import centroid_clusters, jobs, prefix_bpe, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, cluster int, _text string"


def prose(rng, letters, count):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Sources with and without terms, a language in which none is frequent, odd texts and repeated rows."""
    rng = random.Random(5)
    long = "Donaudampfschifffahrtsgesellschaft"
    rows = [(k, prose(rng, "abcÉß", rng.randint(0, 40)) + rng.choice(["", " " + long, " it's <|endoftext|>", "\t-\n42 中文"]),
             rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s2", "s3", None]), "x", 1, None) for k in range(400)]
    odd = [None, "", "  ", "1 2 3", "word" * 9000, "é" * 5, "<|ENDOFTEXT|><|startoftext|>a<|endoftext|>", "x\ny",
           "ends with letters", "begins with them", "Ḧ H̱ ẖ İstanbul ẞ", "don't  they'RE 'sOn ''s"]
    rows += [(1000 + k, text, "fr", "only", None, None, "x") for k, text in enumerate(odd)]
    return [*rows, rows[3], rows[3], (2000, None, "en", "empty", None, None, None), (None, None, None, None, None, None, None)]


def divergence_by_hand(rows, least, top):
    counts, documents = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang, held in documents.items():
        kept = [term for term, n in held.items() if n >= least]
        sources = {s: [n[term] for term in kept] for (of, s), n in counts.items() if of == lang}

        def shares(n):
            return [1 + 10**9 * (x + 5) // (sum(n) + 5 * len(kept)) for x in n]

        share = {source: shares(n) for source, n in sources.items()}
        overall = shares([sum(n) for n in zip(*sources.values())])
        for source in sources:
            pairs = [(other, sum(abs(a - b) for a, b in zip(share[source], share[other])))
                     for other in sources if other != source]
            terms = [(term, p - q) for term, n, p, q in zip(kept, sources[source], share[source], overall) if n and p > q]
            for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:limit]
                found |= {(lang, source, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("least, top", [(30, 50), (2, 3), (10_000, 50)])
def test_source_divergence(spark, rows, least, top):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = source_divergence.source_divergence(docs, least, top).collect()
    assert {tuple(row) for row in got} == divergence_by_hand(rows, least, top)
    assert len(got) == len(set(got))


def test_shares_are_exact_for_large_counts():
    counts, total, terms = np.array([0, 1, 10**12, 8 * 10**15]), 8 * 10**15 + 10**12 + 1, 123_457
    want = [1 + 10**9 * (int(n) + 5) // (total + 5 * terms) for n in counts]
    assert source_divergence.shares(counts, np.int64(total), terms).tolist() == want


def test_terms_of_every_length_are_counted_once_in_each_document():
    texts = [b"a" * n + b" " + b"b" * n for n in range(1, 40)] + [b"a" * n for n in range(1, 40)]
    offsets = np.cumsum([0, *map(len, texts)])
    batches = source_divergence.count_terms(np.frombuffer(b"".join(texts), np.uint8), offsets, np.zeros(78, np.int64))
    got = {term: (n, d) for _, terms, ns, ds in batches for term, n, d in zip(terms.to_pylist(), ns, ds)}
    assert got == {letter * n: (size, size) for n in range(1, 40) for letter, size in ((b"a", 2), (b"b", 1))}


def clusters_by_hand(vectors, clusters, rounds):
    points = [(k, [math.floor(1024 * x) for x in v]) for k, v in vectors
              if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(points, key=lambda p: (hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = collections.defaultdict(list)
        for _, v in points:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if groups[k] else c
                     for k, c in enumerate(centroids)]
    return sorted((k, nearest(v)[1], nearest(v)[0]) for k, v in points), centroids


@pytest.fixture(scope="module")
def vectors():
    """Groups of near vectors, equal ones, repeated ids and vectors that take no part."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 64))
    found = [(k, (centres[k % 6] + rng.normal(size=64) * (0.3 if k % 5 else 2)).tolist()) for k in range(500)]
    odd = [None, [], [1.0] * 63, [None] * 64, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [0.0] * 64, [-90_000.0] * 64]
    return [*found, found[0], found[0], (1, found[2][1]), *((600 + k, v) for k, v in enumerate(odd))]


@pytest.mark.parametrize("clusters, rounds", [(8, 10), (1, 2), (40, 4)])
def test_clusters_equal_plain_rounds(spark, vectors, clusters, rounds):
    rows = spark.createDataFrame([(*row, 1.0) for row in vectors], "vec_id long, embedding array<double>, upper double")
    found, centroids = centroid_clusters.cluster_vectors(rows.repartition(3), clusters, rounds)
    want, want_centroids = clusters_by_hand(vectors, clusters, rounds)
    assert sorted(map(tuple, found.collect())) == want
    assert centroids.tolist() == want_centroids


def test_fewer_vectors_than_clusters(spark, vectors):
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    assert centroid_clusters.cluster_vectors(rows.where("vec_id < 0"))[0].count() == 0
    found, _ = centroid_clusters.cluster_vectors(rows.where("vec_id in (5, 6, 7)"))
    assert [row["distance"] for row in found.collect()] == [0, 0, 0]


def test_bounds_hold_and_are_tighter_than_the_full_way():
    rng = np.random.default_rng(3)
    tighter = 0
    for _ in range(300):
        old = rng.normal(size=(5, 4)) * 1000
        new = old + rng.normal(size=(5, 4)) * rng.choice([1, 100, 1000])
        radius = rng.uniform(0, 800, 5)
        most, way = centroid_clusters.nearer_at_most(old, new, radius), np.linalg.norm(new - old, axis=1)
        inside = rng.normal(size=(200, 4))
        inside *= (rng.uniform(0, 1, 200) ** 0.25 / np.linalg.norm(inside, axis=1))[:, None]
        for k in range(5):
            points = old[k] + inside * radius[k]
            nearer = [np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)
                      for j in range(5) if j != k]
            assert np.max(nearer) <= most[k] + 1e-6
            tighter += most[k] < 0.9 * np.delete(way, k).max()
    assert tighter > 300


def test_most_vectors_are_not_compared_with_all_centroids():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 64)) * 1000
    points = np.floor(centres[rng.integers(0, 8, 4000)] + rng.normal(size=(4000, 64)) * 100).astype(np.int64)
    old = np.floor(centres).astype(np.int64)
    new = old + rng.integers(-20, 20, old.shape)
    none = np.full(4000, -1, np.int32), np.zeros(4000), np.zeros(4000)
    cluster, upper, lower, compared = centroid_clusters.Assignment(old)(points, *none)
    assert len(compared) == 4000
    radius = np.array([upper[cluster == k].max(initial=0) for k in range(8)])
    after, _, _, compared = centroid_clusters.Assignment(new, old, radius)(points, cluster, upper, lower)
    assert len(compared) < 400
    assert (after == centroid_clusters.squared_distances(points, new).argmin(1)).all()


def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_encoding_equals_the_tokenizers_library(spark, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    found = prefix_bpe.encode_and_decode(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer_file())
    got = [(row["doc_id"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist(), row["decoded"])
           for row in found.collect()]
    want = []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_words_of_few_letters_are_merged_as_the_library_does():
    tokenizer, encoder = Tokenizer.from_file(tokenizer_file()), prefix_bpe.PieceEncoder(tokenizer_file())
    rng = random.Random(6)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 90))) for letters in ("ab", "ing", "thean", "aé") for _ in range(300)]
    for word, ids in zip(words, encoder([word.encode() for word in words])):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_jobs_return_one_row_for_each_row(spark, tmp_path, rows, vectors):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    encoded = {row["doc_id"]: row for row in jobs.encoded_documents(spark, str(tmp_path)).collect()}
    assert encoded[1000]["ids_sha256"] == encoded[1000]["decoded_sha256"] == hashlib.sha256().hexdigest()
    want, centroids = clusters_by_hand(vectors, 8, 10)
    inertia = collections.Counter()
    for _, cluster, distance in want:
        inertia[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert sorted(map(tuple, jobs.embedding_clusters(spark, str(tmp_path)).collect())) == [
        (k, c, d, inertia[c], sum(inertia.values()), digests[c]) for k, c, d in want]
    assert jobs.source_differences(spark, str(tmp_path)).count() > 0
