"""Repeated passages against a brute-force comparison of all strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from sigaudit.llm import repeated_passages


def brute_force(rows, length):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first[data[i:i + length]] = min(doc_id, first.get(data[i:i + length], doc_id))
    out = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < doc_id:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.add((doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def test_matches_brute_force(make_docs):
    random.seed(13)
    fresh = lambda n: "".join(random.choices("abcdefgh é", k=n))
    passages = [fresh(n) for n in (45, 50, 51, 70, 400)]
    rows = [(i, fresh(random.randint(0, 90)) + random.choice(passages) + fresh(30) + random.choice(passages)[:60]) for i in range(40)]
    rows += [(50, rows[3][1]), (51, None), (52, ""), (53, "x" * 49), (54, "x" * 49), (55, "z" * 9_000), (56, "z" * 50 + "y"), (50, rows[3][1])]
    random.shuffle(rows)
    found = repeated_passages.remove_repeated_passages(make_docs(rows)).drop("kept_text").collect()
    assert len(found) == len(rows) and {tuple(row) for row in found} == brute_force(rows, 50)


def test_no_text_is_stored_between_the_steps(make_docs, monkeypatch):
    kinds, stored = {}, repeated_passages.stored
    monkeypatch.setattr(repeated_passages, "stored", lambda df, purpose: kinds.update(df.dtypes) or stored(df, purpose))
    text = "a passage that is repeated in another document, word for word"
    repeated_passages.remove_repeated_passages(make_docs([(1, text), (2, f"before {text}"), (3, f"{text} after")])).collect()
    assert kinds and not {"string", "binary"} & set(kinds.values())


def test_places_are_kept_in_blocks(spark):
    spans = [(1, 0, 0, 1), (1, 0, 0, 1), (1, 0, 60, 10), (1, 0, 63, 130), (1, 0, 300, 1), (2, 0, 64, 64)]
    table = spark.createDataFrame(spans, "doc_id long, text_key long, place long, strings long")
    found = {row["doc_id"]: row["found"] for row in repeated_passages.places_by_block(table).collect()}
    places = {doc_id: sorted(64 * block + bit for block, begins in blocks for bit in range(64) if begins >> bit & 1)
              for doc_id, blocks in found.items()}
    assert places == {1: [0, *range(60, 193), 300], 2: [*range(64, 128)]}
    assert {doc_id: len(blocks) for doc_id, blocks in found.items()} == {1: 5, 2: 1}


def test_window_minimum():
    values = np.random.default_rng(1).integers(100, size=60).astype(np.uint64)
    for width in (1, 2, 5, 35):
        assert repeated_passages.smallest_in_window(values, width).tolist() == [min(values[i:i + width]) for i in range(61 - width)]


def test_empty_table(make_docs):
    assert repeated_passages.remove_repeated_passages(make_docs([])).collect() == []
