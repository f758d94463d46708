"""The similarity join against a brute-force comparison of all texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from sigaudit.llm import jaccard_join
from sigaudit.llm.components import connected_components


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """doc_id -> (class, links) with copies of the same words as one text."""
    first = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        first.setdefault(tuple((text or "").lower().split()), doc_id)
    sets = {doc_id: shingles(" ".join(words)) for words, doc_id in first.items()}
    near = {a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    out = {}
    for doc_id, text in rows:
        start = first[tuple((text or "").lower().split())]
        seen, ahead = {start}, [start]
        while ahead:
            ahead = [b for a in ahead for b in near[a] if b not in seen and not seen.add(b)]
        out[doc_id] = (min(seen), len(near[start]))
    return out


@pytest.fixture(scope="module")
def rows():
    random.seed(11)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for length in (60, 200, 900):
        for _ in range(6):
            base = random.choices(words, k=length)
            for edits in (0, 0, 1, 2, 4, 8, 30):
                text = list(base)
                for _ in range(edits):
                    text[random.randrange(length)] = random.choice(words)
                texts.append(" ".join(text))
    texts += ["a b c", "A  b\nc", "a b", None, "", " ", "x " * 40_000, "x " * 40_000 + "y"]
    random.shuffle(texts)
    return list(enumerate(texts))


def test_matches_brute_force(make_docs, rows):
    wanted = brute_force(rows)
    for block in (500, 3):
        found = jaccard_join.join_similar_texts(make_docs(rows), block=block).collect()
        assert {row["doc_id"]: (row["class_id"], row["links"]) for row in found} == wanted


def test_one_document_of_each_class_stays(make_docs, rows):
    kept = jaccard_join.one_of_each_class(make_docs(rows))
    assert kept.columns == make_docs([]).columns
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted({root for root, _ in brute_force(rows).values()})


def test_prefix_is_shortened_to_the_target_recall():
    assert jaccard_join.matched_prefix(0.8, 14, 8, 0.0) == 8
    length = jaccard_join.matched_prefix(0.8, 14, 8, 0.9999)
    assert 1 - (1 - 0.8 ** length) ** 14 >= 0.9999 > 1 - (1 - 0.8 ** (length + 1)) ** 14


def test_short_texts_have_one_ngram():
    grams, bounds = jaccard_join.ngram_hashes(pa.array(["a b", "", "a b c d e f", "A B"]), 5)
    assert bounds.tolist() == [0, 1, 1, 3, 4] and grams[0] == grams[3]


def test_empty_table(make_docs):
    assert jaccard_join.join_similar_texts(make_docs([])).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    roots = dict(map(tuple, connected_components(links).collect()))
    assert roots == {i: 0 for i in range(41)} | {100: 100, 101: 100}
