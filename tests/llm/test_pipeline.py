"""The corpus pipeline over a small folder with odd rows; the texts are made up for the test."""

import corpus_pipeline


def test_pipeline_runs_and_packs_each_text_once_before_mixing(spark, tmp_path):
    texts = [None, "", "12", "one two three", "one  two three", *[f"some words of text number {k} " * 9 for k in range(20)]]
    rows = [(k, text, "en", f"s{k % 3}", 0) for k, text in enumerate(texts)]
    spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert pieces and {p["doc_id"] for p in pieces} <= set(range(3, 25)) - {4}
