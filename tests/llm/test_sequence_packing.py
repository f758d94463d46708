"""Packed sequences against the tokenizer itself, and the packing rule on its own."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from sigaudit.llm import sequence_packing as packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_rows():
    random.seed(3)
    words = ["The", "the,", "don't", "ÜBER", "H̱", "ẖ", "naïve", "12,50", "東京", "x y", "İ", "é", "́", "ΟΔΟΣ"]
    rows = [(i, " ".join(random.choices(words, k=random.randint(0, 60)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, " \t\n\x0b\x0c\r "), (203, "a \0 b\0c \0"), (204, "<|endoftext|> end"), (205, "word " * 3000),
             (206, "q" * 20_000), (7, "again"), (7, "again")]
    random.shuffle(rows)
    return rows


def test_pieces_are_the_documents_tokens(make_docs, tokenizer_file):
    rows = odd_rows()
    found = packing.pack_documents(make_docs(rows), tokenizer_file, capacity=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    expected = defaultdict(list)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), 256):
            expected[doc_id].append((start // 256, start, ids[start:start + 256]))
    pieces = defaultdict(list)
    for row in found:
        pieces[row["doc_id"]].append((row["piece"], row["start"], np.frombuffer(row["ids"], dtype="<u4").tolist()))
        assert row["length"] == len(row["ids"]) // 4
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in expected.items()}

    sequences = defaultdict(list)
    for row in found:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256


def test_each_piece_goes_where_it_fits_best():
    random.seed(4)
    for limit in (1, 3, 50):
        sequences, open_fills, next_id = packing.OpenSequences(20, limit, 0), {}, 0
        for _ in range(500):
            length = random.randint(1, 20)
            sequence, offset = sequences.place(length)
            fitting = [fill for fill in open_fills.values() if fill + length <= 20]
            assert offset == max(fitting, default=0)
            if fitting:
                assert open_fills.pop(sequence) == offset
            else:
                assert sequence == next_id
                next_id += 1
            if offset + length < 20:
                if len(open_fills) == limit:
                    fullest = max(open_fills.values())
                    closed = [s for s, fill in open_fills.items() if fill == fullest and s not in sum(sequences.by_space.values(), [])]
                    del open_fills[closed[0]]
                open_fills[sequence] = offset + length
            assert sequences.count == len(open_fills) <= limit


def test_sequences_are_nearly_full(make_docs, tokenizer_file):
    random.seed(5)
    rows = [(i, "the " * random.randint(1, 300)) for i in range(1500)]
    found = packing.pack_documents(make_docs(rows).coalesce(1), tokenizer_file, capacity=512).select("sequence_id", "length").collect()
    needed = sum(row["length"] for row in found) / 512
    assert len({row["sequence_id"] for row in found}) <= 1.01 * needed + 1


def test_words_are_forgotten_but_never_wrong(tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 5)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokens = packing.WordTokens(file.read())
    for text in ("a b c d", "a b e f", "c d e f g h i", "a"):
        assert np.frombuffer(tokens.encode([text])[0], dtype="<u4").tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_word_is_learned_once_whatever_mark_follows(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        tokens = packing.WordTokens(file.read())
    text = "The end, the end. An end;the (end), l'été, fin.'s"
    assert np.frombuffer(tokens.encode([text])[0], dtype="<u4").tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids
    assert {b"end", b",", b".", b";"} <= tokens.known.keys() and not {b"end,", b"end.", b"end;the"} & tokens.known.keys()


def test_marks_stay_with_their_word_if_the_tokenizer_joins_them():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "end": 1, "end,": 2, ",": 3}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    found = packing.WordTokens(tokenizer.to_str()).encode(["end, end", "", "end end,"])
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in found] == [[2, 1], [], [1, 2]]


def test_empty_table(make_docs, tokenizer_file):
    assert packing.pack_documents(make_docs([]), tokenizer_file).collect() == []
