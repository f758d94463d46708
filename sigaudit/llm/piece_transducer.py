"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The model file is compiled once: its normaliser, its pieces, and one byte piece for
each byte of a character that no piece spells.  Composed with a text, the pieces
give an arc for every stretch of characters that spells one.  Costs along a path add up, and
the encoding is the path of least total cost (the tropical semiring).

The vocabulary is one of byte-pair merges, and there a piece may only follow another
if merging the text of both would give just these two; all other arcs cost infinity.
That leaves one path of finite cost to every place in the text, so the search ends at the
first path that reaches the end.

No piece spans certain pairs of neighbouring characters, such as a letter and the
next word's start.  Texts are cut at those pairs, and each distinct cutting is
composed once; what a task remembers of earlier ones is bounded, however large the vocabulary
of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigaudit.llm.hashed_tokens import text_column, text_slices

SPACE = "▁"
#: Text bytes that are encoded at once, which bounds the working arrays of a task.
SLICE_BYTES = 1 << 19
#: Pieces that are decoded at once; longer documents are decoded alone.
SLICE_PIECES = 1 << 19
#: Cuttings, and pairs of pieces, whose outcome a task remembers: those met last.
REMEMBERED = 1 << 16
#: Letters of a usual piece: the search for the longest one begins there.
USUAL_LETTERS = 4


class PieceTransducer:
    """A compiled model: ``encode`` gives piece numbers for texts, ``decode`` gives texts back."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = model
        self.processor = processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = processor.get_piece_size()
        self.byte_pieces, scores = [0] * 256, {}
        spelled = [b""] * count
        for i in range(count):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_pieces[value], spelled[i] = i, bytes([value])
            elif not (processor.is_control(i) or processor.is_unknown(i)):
                scores[piece], spelled[i] = (-processor.get_score(i), i), piece.replace(SPACE, " ").encode()
        self.rank = {piece: rank for rank, piece in enumerate(sorted(scores, key=scores.__getitem__))}
        # The two parts that each piece is merged from last; a piece that merging never forms has none.
        self.parts = {piece: parts for piece in self.rank if len(parts := self.last_parts(piece)) <= 2}
        self.pieces = {piece: scores[piece][1] for piece in self.parts}
        # For every beginning of a piece, the longest piece that it begins with.
        self.longest_in = {"": ""}
        for beginning in sorted({piece[:end] for piece in self.pieces for end in range(1, len(piece) + 1)}, key=len):
            self.longest_in[beginning] = beginning if beginning in self.pieces else self.longest_in[beginning[:-1]]
        self.spelling = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.spelled_bytes = np.array([len(s) for s in spelled])
        self.spelled_from = np.cumsum(self.spelled_bytes) - self.spelled_bytes
        self._compile_joints()
        self.may_follow = lru_cache(REMEMBERED)(self.may_follow)
        self.shortest_path = lru_cache(REMEMBERED)(self.shortest_path)

    def __reduce__(self):
        return PieceTransducer, (self.model,)

    def _compile_joints(self) -> None:
        """Which neighbouring characters some piece spans; letters of no longer piece share number 0."""
        joints = {pair for piece in self.pieces for pair in zip(piece, piece[1:])}
        letters = {letter: i for i, letter in enumerate(sorted({c for pair in joints for c in pair}), 1)}
        self.letter_number = np.zeros(0x110000, dtype=np.int32)
        self.letter_number[[ord(letter) for letter in letters]] = list(letters.values())
        self.joined = np.zeros((len(letters) + 1, len(letters) + 1), dtype=bool)
        for a, b in joints:
            self.joined[letters[a], letters[b]] = True

    def last_parts(self, piece: str) -> list[str]:
        """What is left of a piece's letters when the best-ranked neighbours are merged until two parts remain."""
        parts = list(piece)
        while len(parts) > 2:
            found = [(self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
            if not found:
                break
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the text of both pieces gives just these two.

        The merges next to the boundary are undone one by one, the latest first.  If the
        parts that then touch could have merged before the merge just undone, they would have.
        """
        rank, undone = self.rank, len(self.rank)
        while True:
            across = rank.get(left + right)
            if across is not None and across < undone:
                return False
            if len(left) > 1 and (len(right) == 1 or rank[left] > rank[right]):
                undone, left = rank[left], self.parts[left][1]
            elif len(right) > 1:
                # Of equal merges the left one comes first, so here an equal rank counts as earlier.
                undone, right = rank[right] + 1, self.parts[right][0]
            else:
                return True

    def shortest_path(self, text: str) -> list[int]:
        """The pieces on the one path of finite cost through a cutting.

        The longest piece that may come next is tried first.  Only one path leads to each place,
        so a place from which none goes on is never tried again.
        """
        pieces, longest_in, may_follow = self.pieces, self.longest_in, self.may_follow
        if text in pieces:
            return [pieces[text]]
        if len(text) == 1:
            return [self.byte_pieces[value] for value in text.encode()]
        path, start, closed, size, last = [], 0, set(), len(text), ""
        while start < size:
            end = start + USUAL_LETTERS
            piece = text[start:end]
            if piece in longest_in:
                while end < size and (longer := text[start:end + 1]) in longest_in:
                    piece = longer
                    end += 1
            else:
                while piece not in longest_in:
                    piece = piece[:-1]
            piece = longest_in[piece]
            while not piece or last and not may_follow(last, piece) or closed and start + len(piece) in closed:
                if piece:
                    piece = longest_in[piece[:-1]]
                elif path:
                    closed.add(start)
                    piece = path.pop()
                    start -= len(piece)
                    last = path[-1] if path else ""
                    piece = longest_in[piece[:-1]]
                else:
                    raise ValueError(f"no pieces of the vocabulary spell {text!r}")
            path.append(piece)
            start += len(piece)
            last = piece
        return [pieces[piece] for piece in path]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts in a row, and where each text's begin, ending with their number."""
        normal = [self.processor.normalize(text) for text in texts]
        whole = "".join(normal)
        bounds = np.concatenate([[0], np.cumsum([len(text) for text in normal])]).astype(np.int64)
        letters = np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32)
        number = self.letter_number[letters]
        cut = np.ones(len(letters), dtype=bool)
        cut[1:] = ~self.joined[number[:-1], number[1:]]
        cut[bounds[:-1][bounds[:-1] < len(letters)]] = True
        places = np.flatnonzero(cut)
        width = np.concatenate([[0], np.cumsum(1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF))])
        offsets = np.append(width[places], width[-1]).astype(np.int32)
        cuttings = pa.StringArray.from_buffers(len(places), pa.py_buffer(offsets), pa.py_buffer(whole.encode())).dictionary_encode()
        paths = [self.shortest_path(cutting) for cutting in cuttings.dictionary.to_pylist()]
        lengths = np.array([len(path) for path in paths], dtype=np.int64)
        pieces = np.array([piece for path in paths for piece in path], dtype=np.int32)
        used = cuttings.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[used])])
        return pieces[stretches(np.cumsum(lengths)[used] - lengths[used], lengths[used])], ends[np.searchsorted(places, bounds)]

    def decode(self, pieces: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts that the pieces spell, without the space that the normaliser puts first."""
        lengths = self.spelled_bytes[pieces]
        data = self.spelling[stretches(self.spelled_from[pieces], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[bounds]
        return [data[start:end].decode(errors="replace").removeprefix(" ") for start, end in zip(ends, ends[1:])]


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start``, ``start + 1``, ... of every stretch, one after the other."""
    total = int(lengths.sum())
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(total)


def compile_transducer(model_file: str) -> PieceTransducer:
    with open(model_file, "rb") as file:
        return PieceTransducer(file.read())


def encode_documents(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """``docs`` with ``pieces``, the piece numbers of ``text``.  Null texts count as empty and have none.

    With ``decode`` the pieces are decoded in the same pass, and ``decoded`` holds the result.
    """
    transducer = docs.sparkSession.sparkContext.broadcast(compile_transducer(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch)
            for start, end in text_slices(texts, SLICE_BYTES):
                pieces, bounds = transducer.value.encode(texts[start:end].to_pylist())
                column = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(pieces))
                added = [column, pa.array(transducer.value.decode(pieces, bounds), pa.string())] if decode else [column]
                yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns, *added], schema.names)

    plain = docs.drop("pieces", "decoded") if decode else docs.drop("pieces")
    schema = T.StructType([*plain.schema, T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    if decode:
        schema = T.StructType([*schema, T.StructField("decoded", T.StringType())])
    return plain.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``pieces`` spells; null pieces spell the empty text."""
    transducer = encoded.sparkSession.sparkContext.broadcast(compile_transducer(model_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pieces")
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]).astype(np.int64)
            pieces, texts, start = lists.flatten().to_numpy(), [], 0
            while start < len(lists):
                end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + SLICE_PIECES, "right")) - 1)
                texts += transducer.value.decode(pieces[bounds[start]:bounds[end]], bounds[start:end + 1] - bounds[start])
                start = end
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    plain = encoded.drop("decoded")
    return plain.mapInArrow(decode, T.StructType([*plain.schema, T.StructField("decoded", T.StringType())]))


def restores_text() -> Column:
    """Whether ``decoded`` is ``text`` again; the space sign of the vocabulary reads as a space."""
    return F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), SPACE, " ")
