"""Importance resampling: n-gram counts, exact sample size, and which texts it prefers."""

from __future__ import annotations

import random

import pyarrow as pa

from sigaudit.llm import importance_resampling as resampling


def test_good_looking_texts_are_kept(make_docs, spark):
    random.seed(3)
    plain, junk = [f"word{i}" for i in range(50)], [f"zz{i} ###" for i in range(50)]
    rows = [(i, " ".join(random.choices(junk if i % 4 == 0 else plain, k=40))) for i in range(400)]
    rows += [(900, None), (901, ""), (5, rows[5][1]), (902, "word1 " * 30_000)]
    good = spark.createDataFrame([(i,) for i in range(0, 400) if i % 4 and i % 3 == 0], "doc_id long")
    found = resampling.resample_by_importance(make_docs(rows), good, 0.75).collect()
    assert len(found) == len(rows) and sorted(row["rank"] for row in found) == list(range(1, len(rows) + 1))
    kept = {row["doc_id"] for row in found if row["kept"]}
    assert sum(row["kept"] for row in found) == round(0.75 * len(rows))
    assert sum(i in kept for i in range(400) if i % 4 == 0) <= 5
    assert all(row["log_weight"] == 0 for row in found if row["doc_id"] in (900, 901))
    again = resampling.resample_by_importance(make_docs(rows), good, 0.75)
    assert {row["doc_id"] for row in again.collect() if row["kept"]} == kept


def test_ngrams_stay_inside_a_text():
    grams, owner = resampling.ngram_buckets(pa.array(["a b!", "", "b", "a B"]), 1 << 40)
    assert owner.tolist() == [0, 0, 0, 2, 3, 3, 0, 0, 3]
    assert grams[1] == grams[3] == grams[5] and grams[6] == grams[8] and len(set(grams.tolist())) == 5


def test_without_labels_every_text_weighs_the_same(make_docs, spark):
    none = spark.createDataFrame([], "doc_id long")
    found = resampling.resample_by_importance(make_docs([(1, "a"), (2, "b c")]), none, 0.5).collect()
    assert [row["log_weight"] for row in found] == [0, 0] and sum(row["kept"] for row in found) == 1
    assert resampling.resample_by_importance(make_docs([]), none, 0.5).collect() == []
