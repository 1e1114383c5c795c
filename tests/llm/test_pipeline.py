"""The corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    vocabulary = ["mono", "kata", "lima", "sora", "teno", "vila", "rudo", "pemi", "zaku", "holi"]

    def text(seed: int, n: int = 60) -> str:
        return " ".join(random.Random(seed).choices(vocabulary, k=n))

    clean = [(i, text(i), "aa", "s", 0) for i in range(40)]
    item = text(1000, 30)
    rows = [
        *clean, (100, text(0), "aa", "s", 0), (101, None, "aa", "s", 0), (102, "123", "aa", "s", 0),
        (103, text(50) + " " + item + " " + text(51), "aa", "s", 0),
        (104, text(52) + " password=hunter22x", "aa", None, 0),  # an invented credential
        (None, text(53), "aa", "s", 0), (None, text(54), None, "s", 0), (5, text(5), "aa", "s", 0),
    ]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, columns)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    found = kept.collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == [*range(40), 104]
    assert sum(r.doc_id is None for r in found) == 2
    assert next(r.text for r in found if r.doc_id == 104).endswith("[SECRET]")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert "copies" in corpus_pipeline.run(spark, str(tmp_path)).columns
