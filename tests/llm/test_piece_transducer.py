"""Encoding by shortest path against merging, and exact round trips."""

from __future__ import annotations

import os
import random
import tracemalloc

import pytest

from sigaudit.llm import piece_transducer

TEXTS = [None, "", " ", "  two  spaces ", "Tab\tand\nline\r\n", "Ünïcödé, naïve café", "数字 и буквы 🙂 \u0000 end", "▁ sign ▁▁",
         "def f(x):\n    return x ** 2  # ok", "aaaaaaaaaaaaaaaaaaaaaaaaa", "3.14159, 10,000!!! ###", "é ​", "word " * 30_000]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_paths_equal_merging(model_file):
    transducer = piece_transducer.compile_transducer(model_file)
    random.seed(6)
    letters = "eeetttaaaooinnsshhrrddlcumwfgypbvkjxqz'.,-  ▁éüß"
    texts = ["".join(random.choices(letters, k=random.randint(1, 40))) for _ in range(5_000)]
    texts += [text for text in TEXTS if text]
    pieces, bounds = transducer.encode(texts)
    assert [pieces[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == transducer.processor.encode(texts)


def test_what_is_remembered_does_not_grow_with_the_vocabulary(model_file):
    transducer = piece_transducer.compile_transducer(model_file)
    random.seed(7)
    tracemalloc.start()
    for _ in range(30):
        transducer.encode([" ".join("".join(random.choices("etaoinshrdlu", k=12)) for _ in range(5_000))])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 50_000_000


def test_few_stretches_are_looked_up_for_a_piece(model_file):
    class Counted(dict):
        looked_up = 0

        def __contains__(self, key):
            Counted.looked_up += 1
            return super().__contains__(key)

        def __getitem__(self, key):
            Counted.looked_up += 1
            return super().__getitem__(key)

    transducer = piece_transducer.compile_transducer(model_file)
    for name, table in list(vars(transducer).items()):
        if isinstance(table, dict) and name not in ("rank", "parts"):
            setattr(transducer, name, Counted(table))
    random.seed(8)
    syllables = ["the", "ing", "on", "er", "tion", "en", "sh", "th", "at", "ou"]
    pieces, _ = transducer.encode([" ".join("".join(random.choices(syllables, k=5)) for _ in range(2_000))])
    assert Counted.looked_up < 8 * len(pieces)


def test_documents_come_back(make_docs, model_file):
    docs = make_docs([*enumerate(TEXTS), (3, TEXTS[3])])
    encoded = piece_transducer.encode_documents(docs, model_file)
    decoded = piece_transducer.decode_documents(encoded, model_file)
    assert decoded.columns == [*docs.columns, "pieces", "decoded"]
    rows = decoded.withColumn("same", piece_transducer.restores_text()).collect()
    assert len(rows) == len(TEXTS) + 1 and all(row["same"] for row in rows)
    assert [row["pieces"] for row in rows if not row["text"]] == [[], []]
    assert piece_transducer.decode_documents(piece_transducer.encode_documents(make_docs([]), model_file), model_file).collect() == []
