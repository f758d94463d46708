"""Language identification by unigram models summed over all segmentations.

Every language has a probability for each piece of one fixed, public vocabulary.
A word can be cut into pieces in many ways; its probability is the sum over all of
them, found by a forward pass over its letters.  The piece probabilities are
fitted by expectation maximisation, which counts each piece by the share of the
segmentations that use it.  A text belongs to the language under which its words are most
probable together.

All distinct words of a slice of text run through the forward pass together, one
letter at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigaudit.llm.hashed_tokens import text_column, text_slices
from sigaudit.llm.storage import stored

#: Labelled documents that each language's model is fitted on, at most (in expectation).
FIT_DOCUMENTS = 2_000
FIT_ROUNDS = 4
#: Added to each piece's expected count, so that no piece is impossible.
SMOOTHING = 0.05

WORD_START = "▁"
UNDETERMINED = "und"
SLICE_BYTES = 1 << 24
WORD_BLOCK = 50_000
HASH_BASE = np.uint64(0x100000001B3)


@dataclass
class SegmentationModel:
    """Pieces by hash, and their log probabilities: one row a piece, one column a language.

    The last row stands for any letter outside the vocabulary.
    """

    languages: list[str]
    hashes: np.ndarray
    longest: int
    log_probs: np.ndarray


def vocabulary_pieces(model_file: str) -> list[str]:
    """Lower-case letter pieces of a SentencePiece vocabulary."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size())
              if not processor.is_byte(i) and not processor.is_control(i) and not processor.is_unknown(i))
    return sorted(p for p in set(pieces)
                  if p == p.lower() and (p == WORD_START or p.removeprefix(WORD_START).isalpha()))


def distinct_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """The distinct lower-case words, and for each occurrence its word and its text."""
    runs = pc.split_pattern_regex(pc.utf8_lower(texts), pattern=r"\PL+")
    owner, words = pc.list_parent_indices(runs).to_numpy(), pc.list_flatten(runs).dictionary_encode()
    codes = words.indices.to_numpy()
    real = pc.utf8_length(words.dictionary).to_numpy()[codes] > 0 if len(codes) else np.zeros(0, dtype=bool)
    return words.dictionary, codes[real], owner[real]


def _forward(words: list[str], model: SegmentationModel, language: np.ndarray | None = None):
    """Runs all words, longest first, through the forward pass.

    Yields for each letter position the number of words that reach it, their pieces
    that end there (by length) and the log probability of everything up to there.
    ``language`` gives the one column that counts for each word; by default all do.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths) - lengths
    unknown, columns = len(model.hashes), model.log_probs.shape[1] if language is None else 1
    endings = np.zeros((model.longest, len(words)), dtype=np.uint64)
    reached = [np.zeros((len(words), columns))]
    for position in range(int(lengths[0]) if len(words) else 0):
        active = int(np.searchsorted(-lengths, -position, "left"))
        endings = endings[:, :active]
        endings[1:] = endings[:-1] * HASH_BASE
        endings[0] = 0
        endings += letters[starts[:active] + position]
        found = endings[:min(position + 1, model.longest)]
        at = np.minimum(np.searchsorted(model.hashes, found), unknown - 1)
        pieces = np.where(model.hashes[at] == found, at, -1)
        pieces[0][pieces[0] < 0] = unknown
        costs = model.log_probs[pieces] if language is None else model.log_probs[pieces, language[:active]][..., None]
        paths = costs + np.stack([reached[-1 - i][:active] for i in range(len(pieces))])
        paths[pieces < 0] = -np.inf
        best = paths.max(axis=0)
        total = best + np.log(np.exp(paths - best).sum(axis=0))
        reached = [*reached[-model.longest:], total]
        yield active, pieces, total


def word_log_probs(words: pa.StringArray, model: SegmentationModel) -> np.ndarray:
    """The log probability of each word in each language, over all its segmentations."""
    out = np.zeros((len(words), len(model.languages)))
    order = pc.sort_indices(pc.utf8_length(words), sort_keys=[("", "descending")]).to_numpy()
    for start in range(0, len(order), WORD_BLOCK):
        block = order[start:start + WORD_BLOCK]
        marked = [WORD_START + word for word in words.take(pa.array(block)).to_pylist()]
        # A word's last value is the one at its last letter; shorter words drop out on the way.
        for active, _, total in _forward(marked, model):
            out[block[:active]] = total
    return out


def expected_pieces(words: list[str], language: np.ndarray, times: np.ndarray, model: SegmentationModel) -> np.ndarray:
    """How often each piece is expected in the words' segmentations, for each language."""
    order = np.argsort([-len(word) for word in words], kind="stable")
    words, language, times = [WORD_START + words[i] for i in order], language[order], times[order]
    steps = list(_forward(words, model, language))
    counts = np.zeros_like(model.log_probs)
    reached = [np.zeros((len(words), 1)), *(total for _, _, total in steps)]
    whole = np.zeros(len(words))
    for active, _, total in steps:
        whole[:active] = total[:, 0]
    after = [np.full(len(r), -np.inf) for r in reached]
    lengths = np.array([len(word) for word in words])
    for position in range(len(steps), 0, -1):
        active, pieces, _ = steps[position - 1]
        after[position][lengths[:active] == position] = 0
        for i, piece in enumerate(pieces):
            known = np.flatnonzero(piece >= 0)
            onward = model.log_probs[piece[known], language[known]] + after[position][known]
            back = after[position - i - 1]
            share = np.exp(reached[position - i - 1][known, 0] + onward - whole[known])
            np.add.at(counts, (piece[known], language[known]), share * times[known])
            back[known] = np.logaddexp(back[known], onward)
    return counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, labels = text_column(batch), batch.column("language").to_numpy(zero_copy_only=False)
        for start, end in text_slices(texts, SLICE_BYTES):
            words, codes, owner = distinct_words(texts[start:end])
            if len(codes):
                keys, times = np.unique(labels[start:end][owner].astype(np.int64) * len(words) + codes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((keys // len(words)).astype(np.int32)), words.take(pa.array(keys % len(words))), pa.array(times)],
                    ["language", "word", "times"])


def _expect(batches: Iterator[pa.RecordBatch], model: SegmentationModel) -> Iterator[pa.RecordBatch]:
    counts = np.zeros_like(model.log_probs)
    for batch in batches:
        words, times = batch.column("word").to_pylist(), batch.column("times").to_numpy()
        if words:
            counts += expected_pieces(words, batch.column("language").to_numpy(), times, model)
    piece, language = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(piece.astype(np.int32)), pa.array(language.astype(np.int32)),
                                      pa.array(counts[piece, language])], ["piece", "language", "times"])


def fit_languages(labelled: DataFrame, pieces: list[str], documents: int = FIT_DOCUMENTS,
                  rounds: int = FIT_ROUNDS) -> SegmentationModel:
    """Fit one unigram model for each value of ``lang`` in ``labelled``; rows without one are ignored.

    Of a language with more than ``documents`` rows, about that many are used, chosen by
    a hash of ``doc_id``.  What reaches the driver is one number for each piece and language.
    """
    sizes = {row["lang"]: row["count"] for row in labelled.filter("lang IS NOT NULL").groupBy("lang").count().collect()}
    hashes = []
    for piece in pieces:
        value = 0
        for letter in piece:
            value = (value * int(HASH_BASE) + ord(letter)) % (1 << 64)
        hashes.append(value)
    model = SegmentationModel(sorted(sizes), np.sort(np.array(hashes, dtype=np.uint64)), max(map(len, pieces)),
                              np.full((len(pieces) + 1, len(sizes)), -np.log(len(pieces) + 1)))
    if not sizes:
        return model
    names = F.lit(model.languages)
    chosen = F.lit([min(1.0, documents / sizes[name]) for name in model.languages])
    ticket = F.shiftrightunsigned(F.xxhash64("doc_id"), 12) / F.lit(float(1 << 52))
    sample = (labelled.filter("lang IS NOT NULL").withColumn("language", (F.array_position(names, F.col("lang")) - 1).cast("int"))
              .filter(ticket < F.get(chosen, "language")).select("language", "text"))
    words = stored(sample.mapInArrow(_count_words, "language int, word string, times long")
                   .groupBy("language", "word").agg(F.sum("times").alias("times")), "language-words")
    for _ in range(rounds):
        counts = np.full_like(model.log_probs, SMOOTHING)
        expected = words.mapInArrow(lambda batches: _expect(batches, model), "piece int, language int, times double")
        for row in expected.groupBy("piece", "language").agg(F.sum("times").alias("times")).collect():
            counts[row["piece"], row["language"]] += row["times"]
        model = SegmentationModel(model.languages, model.hashes, model.longest, np.log(counts / counts.sum(axis=0)))
    return model


def _predict(batches: Iterator[pa.RecordBatch], model: SegmentationModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = text_column(batch)
        totals, lettered = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), dtype=bool)
        for start, end in text_slices(texts, SLICE_BYTES):
            words, codes, owner = distinct_words(texts[start:end])
            lettered[start + owner] = True
            if len(codes) and model.languages:
                scores = word_log_probs(words, model)
                for k in range(len(model.languages)):
                    totals[start:end, k] = np.bincount(owner, weights=scores[codes, k], minlength=end - start)
        known = lettered & bool(model.languages)
        best = totals.argmax(axis=1) if model.languages else np.zeros(len(texts), dtype=int)
        share = np.exp(totals - totals.max(axis=1, keepdims=True)) if model.languages else np.ones((len(texts), 1))
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names[np.where(known, best, len(model.languages))], pa.string()),
             pa.array(np.where(known, share.max(axis=1) / share.sum(axis=1), 0.0))], ["doc_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, model: SegmentationModel) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score``, its probability among the languages.

    ``lang_pred`` is ``und`` with score 0 for null texts, texts without letters, and when the
    model knows no language.  Ties go to the first language by name.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _predict(batches, model),
                                                    "doc_id long, lang_pred string, score double")


def in_known_languages(docs: DataFrame, model: SegmentationModel) -> DataFrame:
    """``docs`` without the documents whose language is undetermined.

    A model that knows no language, as one fitted to unlabelled documents, tells nothing about
    them; then every text with a letter stays.  The decision is taken where the text is read,
    so the texts are never shuffled.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    columns = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _predict(iter([batch]), model):
                yield batch.filter(pc.not_equal(found.column("lang_pred"), UNDETERMINED))

    return docs.mapInArrow(keep, docs.schema).select(columns)
