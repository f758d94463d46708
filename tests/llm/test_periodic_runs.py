"""Periodic runs against a direct comparison at every distance, in one piece and in tiles."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sigaudit.llm import periodic_runs


def brute_force(text):
    """Number of words, all runs and the collapsed text, straight from the definition."""
    words = (text or "").encode().split()
    n, runs, gone = len(words), {}, set()
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                runs.setdefault((start, end + period - start), period)  # the smallest period of a stretch comes first
                gone.update(range(start + period, end + period))
            start = end + 1
    found = sorted((start, length, period) for (start, length), period in runs.items())
    return n, found, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def repetitive_text(size):
    """Made-up words with loops, loops in loops and broken loops."""
    words = []
    while len(words) < size:
        unit = random.choices("abc", k=random.choice((1, 1, 2, 3, 5, 8, 13)))
        if random.random() < 0.3:
            unit = unit * random.randint(2, 6) + ["d"]
        words += unit * random.randint(1, 9) + random.choices("abcdé", k=random.randint(0, 3))
    return random.choice((" ", "\n", " \t")).join(words[:size])


def random_rows():
    random.seed(8)
    rows = [(i, repetitive_text(random.randint(0, 160))) for i in range(250)]
    rows += [(300, None), (301, ""), (302, " \n"), (303, "x " * 5), (304, "x " * 6), (305, "x " * 4000), (306, "x y " * 900 + "x"),
             (307, ("a b c d e f g " * 5 + "h ") * 40), (308, "a\x0bb\x0cc\x1cc"), (0, "a a a a a a"), (0, "a a a a a a"), (None, "b " * 700)]
    random.shuffle(rows)
    return rows


@pytest.mark.parametrize("tile_words", [16, 48, 1 << 17])
def test_matches_brute_force(make_docs, tile_words):
    rows = random_rows()
    found = periodic_runs.find_periodic_runs(make_docs(rows), tile_words).collect()
    assert len(found) == len(rows)
    got = sorted(((row["doc_id"], row["n_words"], [tuple(run) for run in row["runs"] or ()], row["collapsed_text"]) for row in found), key=str)
    assert got == sorted(((doc_id, *brute_force(text)) for doc_id, text in rows), key=str)


def test_every_four_periods_and_a_word_lie_in_one_tile():
    for count in (10, 100, 1000, 5000):
        covered = set()
        for shortest, longest, first, end in periodic_runs.tiles(count, 32):
            covered |= {(p, at) for p in range(shortest, longest + 1) for at in range(first, end - 4 * p)}
        assert covered >= {(p, at) for p in range(1, count // 4 + 1) for at in range(count - 4 * p)}


def test_long_uniform_texts_take_few_steps():
    words = np.zeros(1 << 20, dtype=np.int64)
    assert periodic_runs.find_runs(words, 1 << 18).tolist() == [[0, 1 << 20, 1]]


def test_empty_table(make_docs):
    assert periodic_runs.find_periodic_runs(make_docs([])).collect() == []
