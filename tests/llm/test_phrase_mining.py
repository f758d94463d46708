"""Mined phrases against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from sigaudit.llm import phrase_mining


def brute_force(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    out = []
    for lang, n in totals.items():
        found = []
        for (its, words), a in frequent.items():
            inside = (b >= a for (other, longer), b in frequent.items() if other == its and len(longer) > len(words)
                      and any(longer[i:i + len(words)] == words for i in range(len(longer))))
            if its == lang and not any(inside):
                cuts = [(1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
        out += [(lang, i + 1, phrase.decode(), -a, l, r, n, -score) for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def random_rows(count):
    random.seed(6)
    phrases = ["New York City hall", "of the", "the end", "ÉTÉ été", "a a a a a a", "state of the art of", "x\x1cy z"]
    words = [f"w{i}" for i in range(30)] + phrases * 3
    marks = [" ", "  ", "\t", ", ", ".", "\n", " ", " ", " ", " "]
    rows = [(random.choice(("en", "fr", None)), "".join(random.choice(words) + random.choice(marks) for _ in range(random.randint(0, 60)))) for _ in range(count)]
    return rows + [("en", None), ("en", ""), (None, " . "), ("xx", "lonely words"), ("en", "of the " * 3000), rows[0], rows[0]]


@pytest.mark.parametrize("n_shards, top", [(1, 2000), (2, 5), (4, 2000)])
def test_matches_brute_force(make_docs, n_shards, top):
    rows = random_rows(300)
    docs = make_docs([(i, text, lang) for i, (lang, text) in enumerate(rows)]).repartition(7)
    found = phrase_mining.mine_collocations(docs, least=12, top=top, n_shards=n_shards).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 12, top)


def test_late_phrases_are_counted_in_every_shard(make_docs):
    rows = [("en", "late and later still, here")] * 9 + [("en", "nothing")] * 4
    for n_shards in (2, 3):
        docs = make_docs([(i, text, lang) for i, (lang, text) in enumerate(rows)]).repartition(len(rows))
        found = phrase_mining.mine_collocations(docs, least=9, n_shards=n_shards).collect()
        assert [(row["phrase"], row["a"]) for row in found] == [("late and later still", 9)]


def test_phrases_with_one_hash_are_told_apart():
    words = np.array([1, 2, 0, 1, 3, 0, 1, 2], dtype=np.uint64)
    at = np.array([0, 3, 6])
    found = [(place, n) for places, counts in phrase_mining.different_phrases(words, np.zeros(3, dtype=np.uint64), at, 2)
             for place, n in zip(places.tolist(), counts.tolist())]
    assert found == [(0, 2), (3, 1)]


def test_a_counted_phrase_takes_few_bytes():
    words = np.random.default_rng(6).integers(1, 1 << 63, 50_000, dtype=np.uint64)
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([words.tobytes()])], ["lang", "words"])
    every = np.full(1 << 10, (1 << 64) - 1, dtype=np.uint64)
    found = list(phrase_mining._count_names([batch], SimpleNamespace(value=(every, every)), False, 5, 4, 0))
    counts = np.frombuffer(b"".join(value for part in found for value in part.column("counts").to_pylist()), dtype=np.uint32)
    assert counts.sum() == 4 * len(words) - 10
    assert sum(part.nbytes for part in found) < 9 * len(counts)


def test_phrases_that_share_a_short_hash_are_added_up():
    rows = lambda slot, names, counts: {"part": 1, "slot": slot, "names": np.array(names, np.uint32).tobytes(), "counts": np.array(counts, np.uint32).tobytes()}
    schema = pa.schema([("part", pa.int32()), ("slot", pa.int32()), ("names", pa.binary()), ("counts", pa.binary())])
    group = pa.Table.from_pylist([rows(0, [5, 7], [2, 1]), rows(0, [5], [1]), rows(1, [7, 9], [1, 9]), rows(2, [3], [1])], schema)
    summed = phrase_mining._add_counts(group, 4, 3, 2).to_pylist()
    assert summed == [rows(0, [5, 7], [3, 1]), rows(1, [7, 9], [1, 3]), rows(2, [3, 5, 9], [1, 4, 4])]


def test_scores_are_exact_beyond_64_bits(spark):
    a, n = 10**13 + 7, 10**15 + 3
    word = lambda i: i.to_bytes(8, "big")
    frequent = spark.createDataFrame([("en", word(1) + word(2), a), ("en", word(1), a + 5), ("en", word(2), a + 11)], "lang string, phrase binary, f long")
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    assert phrase_mining.score_phrases(frequent, totals).collect()[0]["score"] == 1000 * a * n // ((a + 5) * (a + 11))


def test_empty_table(make_docs):
    assert phrase_mining.mine_collocations(make_docs([])).collect() == []
