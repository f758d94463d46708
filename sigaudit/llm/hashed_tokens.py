"""Token hashes of whole Arrow text columns, computed with numpy on the text bytes.

A token's hash is a polynomial in its bytes modulo 2**64, mixed afterwards.  One
sum over the buffer gives the hashes of all tokens at once, which is what makes
counting n-grams over a large corpus affordable outside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text bytes that are hashed at once; longer documents are hashed alone.
SLICE_BYTES = 1 << 22

BASE = np.uint64(0x9E3779B97F4A7C15)
#: The inverse of BASE modulo 2**64.
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

BLANK, WORD, MARK = 0, 1, 2


def _byte_table(split_marks: bool) -> np.ndarray:
    kinds = np.full(256, WORD, dtype=np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = BLANK
    if split_marks:
        for byte in range(0x21, 0x7F):
            if not chr(byte).isalnum():
                kinds[byte] = MARK
    return kinds


BLANK_SEPARATED, MARKS_APART = _byte_table(False), _byte_table(True)
#: A value for each byte: letters count alike in either case.
BYTE_VALUES = np.array([ord(chr(b).lower()) + 1 if b < 128 else b + 1 for b in range(256)], dtype=np.uint64)


@lru_cache(maxsize=2)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse to the powers 0, 1, ... ``length`` - 1."""
    up, down = np.full(length, BASE), np.full(length, BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.StringArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have about ``size`` bytes together, one row at least."""
    offsets = text_offsets(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, end
        start = end


def text_offsets(texts: pa.StringArray) -> np.ndarray:
    """Where each text begins in the column's buffer, and where the last ends."""
    return np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the offsets of the texts in them."""
    offsets = text_offsets(texts)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(offsets), dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.StringArray:
    """A text column with null as the empty text."""
    return batch.column(name).cast(pa.string()).fill_null("")


def token_hashes(texts: pa.StringArray, kinds: np.ndarray = BLANK_SEPARATED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and the index of each text's first token, ending with their number."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    kind = kinds[data]
    begins = np.ones(len(data), dtype=bool)
    np.not_equal(kind[1:], kind[:-1], out=begins[1:])
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins &= kind != BLANK
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    up, down = powers(max(SLICE_BYTES, 1 << (len(data) - 1).bit_length()))
    terms = BYTE_VALUES[data]
    terms *= up[:len(data)]
    terms[kind == BLANK] = 0
    return mixed(np.add.reduceat(terms, starts) * down[starts]), np.searchsorted(starts, offsets)
