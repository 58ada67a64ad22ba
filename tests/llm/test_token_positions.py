"""Places of documents over several flat token files."""

from starlens.llm.token_files import corpus_positions


def test_positions_run_on_from_file_to_file(spark):
    rows = [("b", 0, 5), ("a", 1, 2), ("a", 0, 0), ("c", 0, 7), ("b", 1, 1)]
    found = corpus_positions(spark.createDataFrame(rows, "file string, document long, tokens long"))
    assert sorted(map(tuple, found.collect())) == [(0, 0), (1, 2), (2, 5), (3, 1), (4, 7)]
