"""Packing tokenised documents into training sequences of a fixed length.

Only a document longer than a sequence is cut.  Everything else goes whole into an open
sequence, by bounded-space online best fit: a task keeps a fixed number of sequences
open and gives each piece to the one that it fills best.  The free spaces of the open
sequences are the set bits of one integer, so that sequence is a shift and a lowest bit
away.  When a piece fits nowhere and no more sequences may be open, the fullest closes.

Every task packs what it reads, as it reads it.  Nothing is shuffled, and a task holds
one batch of documents and the free spaces.  At its end a task leaves a few sequences
short, which is the price for not packing the corpus in one place.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sigaudit.llm.hashed_tokens import text_bytes, text_column, text_slices
from sigaudit.llm.piece_transducer import stretches

CAPACITY = 4096
END_TOKEN = 1
#: Sequences that a task keeps open.  Documents are offered longest first, in groups of fewer.
OPEN_SEQUENCES = 4096
GROUP_ROWS = 2000
#: Words whose tokens a Python worker remembers, and the longest such word in bytes.
REMEMBERED_WORDS = 1 << 20
LONGEST_REMEMBERED = 64
#: Text bytes that are tokenised at once; longer documents are tokenised alone.
WORKING_BYTES = 1 << 23
#: Stands between new words while they are tokenised together.
SEPARATOR = "\0"
#: First byte of combining marks.  A capital before one is left to the tokenizer to lower.
COMBINING = 0xCC
#: Marks that most tokenizers part from the letters next to them.
MARKS = ".,;:!?"
OTHER, BLANK, LETTER, MARK = 0, 1, 2, 3
KINDS = np.full(256, OTHER, dtype=np.uint8)
KINDS[[0x20, *range(0x09, 0x0E)]] = BLANK
KINDS[[*string.ascii_letters.encode()]] = LETTER
KINDS[[*MARKS.encode()]] = MARK
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
#: Sequence numbers of a task begin at its number times this.
SEQUENCES_PER_TASK = 1 << 32

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class WordTokens:
    """Token ids of texts, for tokenizers that never join what white space parts.

    Such a tokenizer gives a word the same ids wherever it stands, so each word is
    tokenised once and its ids, as little-endian 32-bit numbers, are remembered.  Where the
    tokenizer parts marks from letters, a mark is a word of its own.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # a text that spells a control token holds ordinary text
        self.known: dict[bytes, bytes] = {}
        self.separator = self._ids(SEPARATOR)
        self.model = self.tokenizer.model
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Small letters that reach the model as they are need no other step of the tokenizer.
        self.letters_stay = self._parts(string.ascii_lowercase) == [string.ascii_lowercase] and not any(map(str.isalpha, added))
        # One entry for each pair of neighbouring kinds: whether a word begins between them.
        self.begins = np.zeros(16, dtype=bool)
        self.begins[[4 * kind + BLANK for kind in (OTHER, LETTER, MARK)]] = True
        self.begins[[4 * LETTER + MARK, 4 * MARK + LETTER]] = all(self._parts(f"a{mark}a") == ["a", mark, "a"] for mark in MARKS)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _parts(self, text: str) -> list[str]:
        """What the tokenizer's model gets of a text."""
        normalizer, pre_tokenizer = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in pre_tokenizer.pre_tokenize_str(text)] if pre_tokenizer else [text]

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of words that are not known yet."""
        plain = [word for word in words if word.isalpha() and word.islower()] if self.letters_stay else []
        found = {word: np.array([token.id for token in self.model.tokenize(word.decode())], dtype="<u4").tobytes() for word in plain}
        rest = [word for word in words if word not in found]
        return found | self._learn_together(rest) if rest else found

    def _learn_together(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of words that are tokenised in one go."""
        texts = [word.decode() for word in words]
        ids = self._ids(f" {SEPARATOR} ".join(texts))
        cuts = np.flatnonzero(ids == self.separator[0]) if len(self.separator) == 1 else ()
        if len(cuts) != len(words) - 1:  # a word holds the separator itself
            return {word: self._ids(text).tobytes() for word, text in zip(words, texts)}
        data = ids.tobytes()
        return {word: data[4 * start:4 * end] for word, start, end in zip(words, [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)])}

    def _words(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All words in a row, each with the blanks before it, and the number of each text's first, ending with their number."""
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        lower = LOWER[data]
        for row in np.unique(np.searchsorted(offsets, np.flatnonzero(data == COMBINING), "right") - 1):
            lower[offsets[row]:offsets[row + 1]] = data[offsets[row]:offsets[row + 1]]
        kind = KINDS[data]
        begins = np.ones(len(data), dtype=bool)
        begins[1:] = self.begins[4 * kind[:-1] + kind[1:]]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(lower)])
        return words.dictionary_encode(), np.searchsorted(starts, offsets)

    def encode(self, texts: list[str]) -> list[bytes]:
        places, bounds = self._words(texts)
        words = [word.strip() for word in places.dictionary.to_numpy(zero_copy_only=False)]
        found = list(map(self.known.get, words))
        fresh = self._learn(list({word for word, ids in zip(words, found) if ids is None}))
        found = [fresh[word] if ids is None else ids for word, ids in zip(words, found)]
        if len(self.known) + len(fresh) > REMEMBERED_WORDS:
            self.known = {}
        self.known.update((word, ids) for word, ids in fresh.items() if len(word) <= LONGEST_REMEMBERED)
        lengths, used = np.array([len(ids) // 4 for ids in found], dtype=np.int64), places.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[used])])
        data = np.frombuffer(b"".join(found), dtype="<u4")[stretches(np.cumsum(lengths)[used] - lengths[used], lengths[used])].tobytes()
        cuts = (4 * ends[bounds]).tolist()
        return [data[start:end] for start, end in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One tokenizer for each Python worker, which keeps its words from task to task."""
    return WordTokens(tokenizer_json)


class OpenSequences:
    """The free spaces of the sequences that may still take a piece."""

    def __init__(self, capacity: int, limit: int, first_id: int):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.spaces = 0  # bit k: some open sequence has k tokens of free space
        self.by_space: dict[int, list[int]] = {}
        self.count = 0

    def _take(self, space: int) -> int:
        sequences = self.by_space[space]
        sequence = sequences.pop()
        if not sequences:
            self.spaces ^= 1 << space
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens, and the piece's offset there."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = space - length
        if left:
            if self.count == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space.setdefault(left, []).append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.capacity - space


def pieces_of(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: whole sequences, then the rest."""
    for start in range(0, length, capacity):
        yield start, min(capacity, length - start)


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_json: str, capacity: int, end_token: int, limit: int) -> Iterator[pa.RecordBatch]:
    tokens = word_tokens(tokenizer_json)
    sequences = OpenSequences(capacity, limit, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
    end = np.array([end_token], dtype="<u4").tobytes()
    for batch in batches:
        texts = text_column(batch)
        for first in range(0, len(texts), GROUP_ROWS):
            group = texts[first:first + GROUP_ROWS]
            ids = [row + end for a, b in text_slices(group, WORKING_BYTES) for row in tokens.encode(group[a:b].to_pylist())]
            # Longest first: what comes last is short and fills the gaps.
            pieces = sorted(((length, row, start) for row, data in enumerate(ids) for start, length in pieces_of(len(data) // 4, capacity)),
                            key=lambda piece: -piece[0])
            rows = [(row, start // capacity, start, length, ids[row][4 * start:4 * (start + length)], *sequences.place(length))
                    for length, row, start in pieces]
            columns = list(zip(*rows))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.array(columns[0]) + first)), *map(pa.array, columns[1:], kinds)],
                ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_token: int = END_TOKEN,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """One row per piece of a document: its tokens and its place in a training sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer_file`` is a
    file of the ``tokenizers`` library whose pre-tokenizer drops white space.  Each
    document ends in ``end_token``, so an empty or null text is one token long.

    Columns: ``doc_id``; ``piece`` (from 0); ``start``, the document's tokens before it;
    ``length``; ``ids``, the tokens as little-endian 32-bit numbers; ``sequence_id``; and
    ``offset`` in that sequence.  Sequences have no gaps, and at most ``capacity``
    tokens.  Rows that repeat a ``doc_id`` are packed each for itself.  A very long text is
    cut after it is tokenised as a whole; an empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pack(batches, shared.value, capacity, end_token, open_sequences), PIECES)
