"""Byte-balanced shards: groups stay whole, loads are even, slots have no gaps."""

from __future__ import annotations

import random
import zlib

from sigaudit.llm import balanced_sharding


def test_differencing_balances_numbers():
    random.seed(4)
    sizes = [random.randint(1, 10_000) for _ in range(500)]
    shard = balanced_sharding.difference([[s] for s in sizes], 5)[:, 0]
    loads = [sum(s for s, k in zip(sizes, shard, strict=True) if k == i) for i in range(5)]
    assert max(loads) - min(loads) <= 3
    # Known case for two shards: 8, 7, 6, 5, 4 leave a difference of 2.
    two = balanced_sharding.difference([[8], [7], [6], [5], [4]], 2)[:, 0]
    assert abs(sum(s if k else -s for s, k in zip((8, 7, 6, 5, 4), two, strict=True))) == 2


def test_shards_are_even_and_groups_whole(make_docs):
    random.seed(5)
    rows = [(i, "é" * random.randint(0, 400) + str(i % 350)) for i in range(400)]
    rows += [(1000 + i, "same text") for i in range(50)] + [(2000, None), (2001, ""), (2001, "")]
    found = balanced_sharding.shard_documents(make_docs(rows), 6).collect()
    texts, loads, slots, shards = dict(rows), {}, {}, {}
    assert len(found) == len(rows)
    for row in found:
        data = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        loads[row["shard"]] = loads.get(row["shard"], 0) + row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
        shards.setdefault(data, set()).add(row["shard"])
    assert max(loads.values()) - min(loads.values()) <= 20
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_empty_table(make_docs):
    assert balanced_sharding.shard_documents(make_docs([])).collect() == []
