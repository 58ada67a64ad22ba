"""The corpus operators against brute force, on small tables with odd rows.

All texts, credentials among them, are made up for these tests.
"""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starlens.llm import (exact_dedup, language_id, packing, quality_ranking, repeated_passages, secret_scan,
                          simhash_dedup, source_mixing, token_files)
from starlens.llm.jobs import rank_file
from starlens.llm.tokens import TextEncoder

SCHEMA = "doc_id long, text string, lang string, source string, copies long, row_number long, print string, row string"
FILTERS = [exact_dedup.without_exact_duplicates, simhash_dedup.without_near_duplicates,
           lambda docs: source_mixing.mixed_documents(docs, (3, 1, 2)),
           lambda docs: language_id.documents_in_known_languages(docs, language_id.train_language_model(docs))]


def words(seed, count, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """NULLs in every column, empty and long texts, copies, near copies, repeats and repeated rows."""
    base = words(1, 300)
    texts = [base, base, base.replace(" ", "  ", 3), base[:900] + " new words " + base[900:], None, None, "", "   ",
             "word", "Ünï çödé \U0001F600 text", words(2, 20_000), "ab " * 3000, "x" * 5000, words(3, 150),
             words(4, 100) + " " + base[100:700], words(5, 90) + base[100:700], "12 34 !!", words(6, 2) + "\n \t" + base[:50]]
    found = [(k, text, None if k % 5 == 0 else ("de", "en")[k % 2], None if k % 7 == 0 else f"s{k % 3}",
              9, None, "x", None) for k, text in enumerate(texts)]
    return [*found, found[3], found[3], (None, base, None, None, 1, 1, None, None), (None, None, *[None] * 6)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, nothing):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row[0])
    want = sorted((hashlib.sha256(text.encode()).hexdigest(), len(ids), min(i for i in ids if i is not None))
                  for text, ids in groups.items())
    found = exact_dedup.exact_duplicates(docs, capacity=2).collect()
    assert len(found) == len(rows)
    assert sorted((r["text_sha256"], r["group_size"], r["keep_id"]) for r in found if r["kept"]) == want
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def reference_print(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    shingles = [" ".join(found[k:k + 3]) for k in range(len(found) - 2)] or [" ".join(found)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, rows, nothing):
    prints = [reference_print(row[1]) for row in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2)
                 for i in range(len(rows))]
    first = {g: min((row[0] for row, own in zip(rows, group) if own == g and row[0] is not None)) for g in group}
    want = sorted((str(row[0]), f"{value:016x}", first[g]) for row, value, g in zip(rows, prints, group))
    found = simhash_dedup.near_duplicates(docs).collect()
    assert sorted((str(r[0]), r[1], r[2]) for r in found) == want
    assert simhash_dedup.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("crowd", [2, 64])
@pytest.mark.parametrize("varied", [(1 << 64) - 1, 0x0000FFFFFF000000, 0x00000000000FFFFF])
def test_links_lose_no_pair(spark, monkeypatch, distance, crowd, varied):
    """Also where most bits are the same in all fingerprints, so that thresholds differ between parts."""
    monkeypatch.setattr(simhash_dedup, "CROWD", crowd)
    rng = random.Random(distance)
    values = {rng.getrandbits(64) & varied for _ in range(40)}
    for value in list(values)[:6]:
        for _ in range(25):
            value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash_dedup.links_within(spark.createDataFrame([(v,) for v in values], "print long"), distance).collect()

    def groups(pairs):
        root = {v: v for v in values}
        for _ in values:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance]
    assert groups(near) == groups([tuple(link) for link in links])


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [(doc_id, words(k, 60)) for k, doc_id in enumerate([None, None, None, 7, 7, 8])]
    docs = spark.createDataFrame([*texts, texts[0], texts[4]], "doc_id long, text string")
    found = simhash_dedup.without_near_duplicates(docs).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, texts))


def test_repeated_passages(docs, rows, nothing):
    length, texts = 400, [(row[0], (row[1] or "").encode()) for row in rows]
    times = collections.Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    want = []
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if times[text[k:k + length]] > 1:
                gone[k:k + length] = True
        want.append((str(doc_id), len(text), np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum())))
    found = repeated_passages.repeated_passages(docs, length).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], bytes(r["kept"]), sum(s["end"] - s["start"] for s in r["spans"]))
                  for r in found) == sorted(want)
    assert repeated_passages.repeated_passages(nothing).count() == 0


def test_mix_meets_its_targets(docs, rows, nothing):
    found = source_mixing.mix_sources(docs, (3, 1, 2), rows_per_block=4).collect()
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in rows]
    assert sorted(r["size"] for r in found) == sorted(sizes)
    assert sum({r["source_size"]: r["target"] for r in found}.values()) == pytest.approx(1.5 * sum(sizes))
    for size, target in {(r["source_size"], r["target"]) for r in found}:
        own = [r for r in found if r["source_size"] == size]
        assert target <= 2 * size and all(r["copies"] <= 2 for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own) / 2
    assert source_mixing.mix_sources(nothing, (1,)).count() == 0


def test_packing_is_an_exact_round_trip(docs, rows, nothing):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = collections.Counter()
    pieces = packing.pack_documents(docs, rank_file()).collect()
    for row in rows:
        ids = [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1]
        cuts = {(p["start"], p["length"]) for p in pieces if p["doc_id"] == row[0] and p["doc_tokens"] == len(ids)}
        assert sum(length for _, length in cuts) == len(ids)
        want += collections.Counter((row[0], start, zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes()))
                                    for start, length in cuts)
    assert collections.Counter((p["doc_id"], p["start"], p["ids_crc32"]) for p in pieces) == want
    windows = collections.defaultdict(list)
    for p in pieces:
        windows[p["sequence_id"]].append((p["offset"], p["length"]))
    for held in windows.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing.pack_documents(nothing, rank_file()).count() == 0


def test_differencing_balances_windows():
    sizes = [random.Random(k).randint(1, 512) for k in range(300)]
    shares = packing.balanced_windows(sizes, 2048)
    assert sorted(k for share in shares for k in share) == list(range(300))
    assert max(sum(sizes[k] for k in share) for share in shares) <= 2048
    assert len(shares) <= -(-sum(sizes) // 2048) + 1


@pytest.mark.parametrize("text", ["", " ", " a  b", "a \n b\t c ", "it's  'x' 12 ab12", "a<|endoftext|> b", "é x  y",
                                  "tail ", "\n\n x", "日本語 テキスト \U0001F600"])
def test_encoder_equals_the_tokenizer(text):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert np.frombuffer(TextEncoder(rank_file())(text), "<u4").tolist() == tokenizer.encode(
        text, add_special_tokens=False).ids


def test_secrets(spark, nothing):
    texts = ["Password: 'hunter22xx' x", "token=short then secret=\"abcdefgh1\"", "password=secret: abcdefghij",
             "\U0001F600\x01 api_key = ZZZZZZZZ9", "AKIA" + "A1" * 8, "AKIASHORT", "f" * 40 + " " + "0" * 31, None, "",
             "PASSWD:abcdefgh token:abcdefgh", "x" * 20_000 + " apikey:12345678"]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate([*texts, texts[0]])], "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secret_scan.find_secrets(docs).collect()}
    for k, text in enumerate([*texts, texts[0]]):
        want = []
        for place, rule in enumerate(secret_scan.RULES):
            want += [(m.start(), place, m.end()) for m in re.finditer(rule.pattern, text or "")
                     if len(m[rule.group]) >= rule.least]
        assert found[k] == sorted(want), text
    assert secret_scan.find_secrets(nothing).count() == 0


def test_trigram_queries():
    assert secret_scan.trigram_query("abcd") == [[{"abc", "bcd"}]]
    assert secret_scan.trigram_query("(abc|xyz)[0-9]+") == [[{"abc"}, {"xyz"}]]
    assert secret_scan.trigram_query("[a-f]+|abc") == []


def test_languages_of_held_out_texts(spark, nothing):
    kinds = {"en": "etaoinsh", "de": "ßüäöchei", "fr": "éèçquoiu"}
    rows = [(k, words(k, 40, letters), lang) for k, (lang, letters) in
            enumerate([item for item in kinds.items() for _ in range(30)])]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", "de"), (902, "", None)],
                                 "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.where("doc_id % 3 <> 0"))
    found = {r["doc_id"]: r for r in language_id.identify_language(docs, model, ["doc_id"]).collect()}
    assert all(found[k]["lang_pred"] == lang for k, _, lang in rows if k % 3 == 0)
    assert {found[k]["lang_pred"] for k in (900, 901, 902)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    unknown = language_id.train_language_model(nothing)
    assert {r["lang_pred"] for r in language_id.identify_language(docs, unknown, ["doc_id"]).collect()} == {"und"}


@pytest.mark.parametrize("languages", [1, 2, 5, 30])
def test_codewords_differ(languages):
    assert len({tuple(code) for code in language_id.codewords(languages)}) == languages


def test_quality_of_held_out_texts(spark, docs, nothing):
    rows = [(k, words(k, 60) if k % 3 else words(k, 60).upper().replace(" ", "!! "), int(k % 3 > 0)) for k in range(90)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_ranking.train_quality_model(table, table.where("doc_id % 5 <> 0").select("doc_id", "quality"))
    scored = {r["doc_id"]: r for r in quality_ranking.score_quality(table, model).collect()}
    assert all(scored[k]["predicted"] == good for k, _, good in rows if k % 5 == 0)
    assert all(0 <= r["score"] <= 1 for r in quality_ranking.score_quality(docs, model).collect())
    unlabelled = quality_ranking.train_quality_model(table, table.where("false"))
    assert quality_ranking.score_quality(nothing, unlabelled).count() == 0


def test_quality_tells_sense_from_shuffled_words(spark):
    """Sentences made up for the test, and the same words in disorder."""
    rng = random.Random(5)
    people, deeds, things = ["the farmer", "my old neighbour", "a young doctor", "her brother"], [
        "walked slowly to", "never liked", "often spoke about", "had bought"], [
        "the quiet market", "an empty house", "that long road", "his first garden"]
    rows = []
    for k in range(400):
        text = " and ".join(" ".join(map(rng.choice, (people, deeds, things))) for _ in range(8)).split()
        if k % 2:
            rng.shuffle(text)
        rows.append((k, " ".join(text), 1 - k % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_ranking.train_quality_model(table, table.where("doc_id < 300").select("doc_id", "quality"))
    found = {r["doc_id"]: r["predicted"] for r in quality_ranking.score_quality(table, model).collect()}
    assert sum(found[k] == good for k, _, good in rows[300:]) >= 97


def test_documents_across_block_edges(spark, tmp_path):
    files = {"a": [5, 9, 1, 0, 0, 7, 7, 7, 7, 7, 0, 3], "b": [0], "c": [], "d": [4] * 9, "e": [2, 0, 0]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    found = collections.defaultdict(list)
    for r in token_files.document_lengths(spark, str(tmp_path), separator=0, block_tokens=3).orderBy("document").collect():
        found[os.path.basename(r["file"])].append((r["document"], r["start"], r["tokens"]))
    assert found == {"a": [(0, 0, 3), (1, 4, 0), (2, 5, 5), (3, 11, 1)], "b": [(0, 0, 0)], "d": [(0, 0, 9)],
                     "e": [(0, 0, 1), (1, 2, 0)]}


@pytest.mark.parametrize("keep", FILTERS)
def test_filters_return_whole_rows(docs, nothing, keep):
    given, found = set(map(str, docs.collect())), keep(docs)
    assert found.columns == docs.columns
    assert found.count() and set(map(str, found.collect())) <= given
    assert keep(nothing).count() == 0


@pytest.mark.parametrize("keep", FILTERS[:2])
def test_one_row_of_each_group_stays(docs, keep):
    once = keep(docs)
    assert keep(once).count() == once.count() == once.select(F.coalesce("text", F.lit(""))).distinct().count()
