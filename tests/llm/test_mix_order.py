"""The order of a source mix: every stretch holds the sources in their target proportions."""

import collections
import random

import pytest

from starlens.llm.source_mixing import mix_sources, mixed_documents


def test_every_start_of_the_mix_has_target_proportions(spark):
    rng = random.Random(5)
    held = {"a": 60, "b": 400, "c": 150, None: 90}
    rows = [(f"{source} " + "w " * rng.randint(0, 30), source) for source, count in held.items() for _ in range(count)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)] + [(0, *rows[0])] * 3,
                                 "doc_id long, text string, source string").repartition(5)
    plan = mix_sources(docs, (3, 1, 2), rows_per_block=50).collect()
    sources = {k: source for k, (_, source) in enumerate(rows)}
    target = {sources[row["doc_id"]]: row["target"] for row in plan}
    taken = collections.Counter()
    for row in plan:
        taken[row["doc_id"]] += row["copies"]
        assert len(row["finish_times"]) == row["copies"]

    mixed = mixed_documents(docs, (3, 1, 2), rows_per_block=50).collect()
    assert collections.Counter(row["doc_id"] for row in mixed) == +taken
    served = collections.Counter()
    for row in mixed:
        served[row["source"]] += len(row["text"].split())
        times = {source: served[source] / target[source] for source in target}
        # No source is ahead or behind by more than its longest document.
        slack = 32 / min(target.values())
        assert max(times.values()) - min(times.values()) <= 2 * slack
    assert all(served[source] == pytest.approx(target[source], abs=16) for source in target)
