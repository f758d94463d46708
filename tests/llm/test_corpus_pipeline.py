"""The whole pipeline on a small table."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(make_docs, spark, tmp_path):
    random.seed(12)
    words = ["the", "of", "river", "stone", "walks", "under", "bright", "sky", "and", "old", "mill"]
    rows = [(i, " ".join(random.choices(words, k=80)), "en", "ab"[i % 2]) for i in range(40)]
    rows += [(100, rows[0][1], "en", "a"), (101, rows[1][1] + " more", "en", "b"), (102, "12 34", "en", "a"), (103, None, None, None)]
    make_docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*make_docs([]).columns, "pieces", "restored"]
    found = result.collect()
    assert all(row["restored"] and row["pieces"] for row in found)
    ids = [row["doc_id"] for row in found]
    assert not {100, 101, 102, 103} & set(ids) and set(range(1, 40, 2)) <= set(ids)
