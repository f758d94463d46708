"""Language models: the forward pass against an enumeration of segmentations, and held-out accuracy."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from sigaudit.llm import language_id

PIECES = ["▁", "▁a", "a", "ab", "b", "ba", "▁ab", "é"]


def all_segmentations(word, probs, unknown):
    """Every way to cut a word into pieces, with its probability."""
    if not word:
        yield (), 1.0
    for end in range(1, len(word) + 1):
        p = probs.get(word[:end], unknown if end == 1 else None)
        if p is not None:
            for rest, q in all_segmentations(word[end:], probs, unknown):
                yield (word[:end], *rest), p * q


@pytest.fixture(scope="module")
def model(spark):
    fitted = language_id.fit_languages(spark.createDataFrame([], "doc_id long, lang string, text string"), PIECES)
    random.seed(1)
    probs = np.array([[random.random() for _ in "xy"] for _ in range(len(PIECES) + 1)])
    return language_id.SegmentationModel(["x", "y"], fitted.hashes, fitted.longest, np.log(probs / probs.sum(axis=0)))


def piece_probs(model, column):
    values = {}
    for piece in PIECES:
        number = 0
        for letter in piece:
            number = (number * int(language_id.HASH_BASE) + ord(letter)) % (1 << 64)
        values[piece] = math.exp(model.log_probs[int(np.searchsorted(model.hashes, np.uint64(number))), column])
    return values, math.exp(model.log_probs[-1, column])


def test_forward_pass_sums_all_segmentations(model):
    words = ["abba", "a", "éab", "zab", "b"]
    found = language_id.word_log_probs(pa.array(words), model)
    for column in (0, 1):
        for word, value in zip(words, found[:, column], strict=True):
            total = sum(p for _, p in all_segmentations("▁" + word, *piece_probs(model, column)))
            assert math.isclose(math.exp(value), total, rel_tol=1e-9)


def test_expected_counts_match_enumeration(model):
    counts = language_id.expected_pieces(["ab", "abab"], np.array([1, 1]), np.array([3, 1]), model)
    probs, unknown = piece_probs(model, 1)
    wanted = 0.0
    for word, times in (("▁ab", 3), ("▁abab", 1)):
        ways = list(all_segmentations(word, probs, unknown))
        wanted += times * sum(p * len(pieces) for pieces, p in ways) / sum(p for _, p in ways)
    assert math.isclose(counts.sum(), wanted, rel_tol=1e-9) and counts[:, 0].sum() == 0


def test_held_out_accuracy_and_odd_texts(make_docs, spark):
    """Made-up texts of two languages with different syllables."""
    random.seed(2)

    def text(syllables):
        return " ".join("".join(random.choices(syllables, k=3)) for _ in range(30))

    rows = [(i, text(("tion", "the", "ing") if i % 2 else ("ung", "sch", "der")), "en" if i % 2 else "de") for i in range(200)]
    pieces = language_id.vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = language_id.fit_languages(make_docs(rows[:100]), pieces, documents=30)
    odd = [(500, None), (501, "12 !"), (502, ""), (503, "the " * 50_000), (504, "theingtion" * 2_000), (501, "12 !")]
    found = [tuple(row) for row in language_id.identify_languages(make_docs(rows[100:] + odd), model).collect()]
    assert len(found) == 106 and all(0 <= score <= 1 for _, _, score in found)
    labels = {doc_id: lang for doc_id, lang, _ in found}
    assert sum(labels[i] == lang for i, _, lang in rows[100:]) >= 99
    assert [labels[i] for i in range(500, 505)] == ["und", "und", "und", "en", "en"]
    kept = language_id.in_known_languages(make_docs(rows[100:] + odd), model)
    assert kept.columns == make_docs([]).columns and kept.count() == 102


def test_no_labels_and_no_rows(make_docs):
    model = language_id.fit_languages(make_docs([(1, "text")]), PIECES)
    assert [row["lang_pred"] for row in language_id.identify_languages(make_docs([(1, "text")]), model).collect()] == ["und"]
    assert language_id.identify_languages(make_docs([]), model).collect() == []


def test_unlabelled_documents_stay(make_docs):
    docs = make_docs([(1, "some words"), (2, "12 34"), (3, None), (4, ""), (5, "слова")])
    model = language_id.fit_languages(docs, ["some", "words"])
    assert sorted(row["doc_id"] for row in language_id.in_known_languages(docs, model).collect()) == [1, 5]
