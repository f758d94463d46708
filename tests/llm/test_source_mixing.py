"""The weighted mix: targets, whole budget, repeats and reruns."""

from __future__ import annotations

import math

from sigaudit.llm import source_mixing


def by_source(rows):
    sums = {}
    for row in rows:
        known = sums.setdefault(row["source"], [0, row["source_size"], row["target"]])
        known[0] += row["taken"]
    return sums


def test_each_source_reaches_its_target(make_docs):
    rows = [(i, "w " * (1 + i % 7), None, "abc"[i % 3]) for i in range(300)] + [(900, "big " * 4000, None, "a")]
    rows += [(901, None, None, "a"), (902, "", None, None), (903, "one two", None, None), (903, "one two", None, None)]
    mixed = source_mixing.mix_sources(make_docs(rows)).collect()
    assert len(mixed) == len(rows)
    sums = by_source(mixed)
    total = sum(size for _, size, _ in sums.values())
    # a, b, c and null weigh 1, 2, 3 and 1; all but a are too small for their share and stop at three times their size.
    assert [sums[s][2] for s in ("b", "c", None)] == [3 * sums[s][1] for s in ("b", "c", None)]
    assert math.isclose(sum(target for _, _, target in sums.values()), total)
    assert all(abs(taken - target) <= 1 for taken, _, target in sums.values())
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in mixed)
    again = source_mixing.mix_sources(make_docs(rows[::-1])).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_mix_runs_in_order_of_finish_time(make_docs):
    mixed = source_mixing.mix_sources(make_docs([(i, "w w w", None, "ab"[i % 2]) for i in range(40)])).collect()
    times = [row["finish"] for row in mixed]
    assert times == sorted(times)


def test_mixed_documents_repeat(make_docs):
    docs = make_docs([(i, "w w", None, "a" if i < 90 else "b") for i in range(100)] + [(200, None, None, "b")])
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    ids = [row["doc_id"] for row in mixed.collect()]
    assert all(ids.count(i) == 3 for i in range(90, 100)) and 200 not in ids
    assert len(ids) == 100


def test_tables_without_words(make_docs):
    assert source_mixing.mix_sources(make_docs([])).collect() == []
    assert [row["taken"] for row in source_mixing.mix_sources(make_docs([(1, None), (2, " ")])).collect()] == [0, 0]
