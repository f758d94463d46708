"""Exact duplicates against a plain grouping of normalised texts."""

from __future__ import annotations

import hashlib
import re

from sigaudit.llm import exact_dedup

ROWS = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (4, None), (8, ""), (7, " "), (6, "Ä b"), (6, "Ä b"),
        (1, "long " * 30_000), (2, "long\n" * 30_000), (0, "a b")]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return sorted((doc_id, min(ids), len(ids), doc_id == min(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for doc_id in ids)


def test_matches_plain_grouping(make_docs):
    for bits in (0, 3):  # every bucket overfull, with and without room to split
        found = exact_dedup.exact_duplicates(make_docs(ROWS), page_entries=1, directory_bits=bits + 1)
        assert sorted(map(tuple, found.collect())) == expected(ROWS)


def test_keeps_first_of_each_text(make_docs):
    kept = exact_dedup.without_exact_duplicates(make_docs(ROWS))
    assert kept.columns == make_docs([]).columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 1, 3, 4, 6, 6, 7, 9]


def test_empty_table(make_docs):
    assert exact_dedup.exact_duplicates(make_docs([])).collect() == []


def test_only_overfull_buckets_split():
    buckets = exact_dedup.split_buckets({0: 5, 1: 5, 2: 1, 6: 4}, page_entries=6, max_bits=3)
    assert buckets == [0, 1, 2, 2, 4, 4, 4, 4]
