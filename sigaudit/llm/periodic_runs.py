"""Runs of words that repeat with a period: loops, pasted lines, stuck generators.

A run is a stretch of words that are the same ``period`` words apart, at least four
periods and six words long, that no neighbour extends.  Comparing a text with itself at
every distance takes quadratic time, so the periods are taken octave by octave.  For
periods from P to 2P - 1:

1. Boundaries are set every P words.  A run is so long that the 2P words after one of its
   boundaries are repeated one period later.
2. Hashes of all stretches of 2P words name the boundaries and periods where that is so.
3. From there the Z-values, how far the words on either side go on agreeing with
   those a period away, are read off the words themselves and give the run's ends.

A text longer than a tile is spread over the cluster: overlapping tiles, longer for
longer octaves, are solved apart.  What they find is dealt out by document and period,
and pieces that touch are stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigaudit.llm.hashed_tokens import mixed, text_column, text_slices
from sigaudit.llm.storage import stored

#: A run has this many periods, and this many words, at least.
LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Words of the shortest tiles; texts with as many bytes or fewer are solved whole.
TILE_WORDS = 1 << 17
#: A tile is this many times as long as the longest period looked for in it.
TILE_PERIODS = 16

ODD = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:long,length:long,period:long>>"
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def word_numbers(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """One number for each different word, texts in a row, and where each text begins.

    A number that occurs nowhere else follows each text, so no run reaches into the next one.
    """
    known: dict[bytes, int] = {}
    numbers, starts = [], [0]
    for place, words in enumerate(texts):
        numbers += [known.setdefault(word, len(known)) for word in words]
        numbers.append(-1 - place)
        starts.append(len(numbers))
    return np.array(numbers, dtype=np.int64), np.array(starts, dtype=np.int64)


def agreeing(words: np.ndarray, at: int, other: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal those from ``other`` on."""
    room = len(words) - max(at, other) if step > 0 else min(at, other) + 1
    done, size = 0, 64
    while done < room:
        size = min(size, room - done)
        if step > 0:
            same = words[at + done:at + done + size] == words[other + done:other + done + size]
        else:
            same = (words[at - done - size + 1:at - done + 1] == words[other - done - size + 1:other - done + 1])[::-1]
        if not same.all():
            return done + int(same.argmin())
        done, size = done + size, size * 4
    return done


def find_runs(words: np.ndarray, longest_period: int) -> np.ndarray:
    """Start, end and period of all stretches of LEAST_PERIODS periods or more, with periods up to ``longest_period``."""
    found = np.zeros((0, 3), dtype=np.int64)
    names = mixed(words.view(np.uint64) * ODD + ODD)
    names = mixed(names[:-1] * ODD + names[1:])
    octave = 1
    while octave <= longest_period and LEAST_PERIODS * octave <= len(words):
        # names[i] stands for the 2 * octave words from i on.
        rows = len(names) // octave - 1
        later = names[octave:octave + rows * octave].reshape(rows, octave)
        boundary, distance = np.nonzero(later == names[:rows * octave:octave, None])
        boundary, period = boundary * octave, distance + octave
        # The last boundaries have fewer than ``octave`` distances left to look at.
        rest = names[octave + rows * octave:]
        more = np.flatnonzero(rest == names[rows * octave])
        boundary = np.concatenate([boundary, np.full(len(more), rows * octave)])
        period = np.concatenate([period, more + octave])
        found = np.concatenate([found, _octave_runs(words, boundary, period, octave, longest_period, found)])
        names = mixed(names[:-2 * octave] * ODD + names[2 * octave:])
        octave *= 2
    return found


def _octave_runs(words: np.ndarray, boundary: np.ndarray, period: np.ndarray, octave: int, longest_period: int,
                 shorter: np.ndarray) -> np.ndarray:
    """The runs at these boundaries and periods that are no runs of a shorter period."""
    wanted = period <= longest_period
    if len(shorter):
        # Inside a run of a shorter period, a longer one can only be a multiple of it.
        order = np.argsort(shorter[:, 0])
        starts, reach = shorter[order, 0], np.maximum.accumulate(shorter[order, 1])
        before = np.searchsorted(starts, boundary, "right") - 1
        wanted &= (before < 0) | (reach[before] < boundary + period + 2 * octave)
    boundary, period = boundary[wanted], period[wanted]
    order = np.lexsort((boundary, period))
    boundary, period = boundary[order], period[order]
    # Of neighbouring boundaries of one run, the first one does.
    first = np.ones(len(period), dtype=bool)
    first[1:] = (period[1:] != period[:-1]) | (boundary[1:] != boundary[:-1] + octave)
    runs, last_period, last_end = [], 0, 0
    for at, distance in zip(boundary[first].tolist(), period[first].tolist()):
        if distance == last_period and at + distance < last_end:
            continue
        ahead, back = agreeing(words, at, at + distance, 1), agreeing(words, at - 1, at + distance - 1, -1)
        if ahead + back >= (LEAST_PERIODS - 1) * distance:
            last_period, last_end = distance, at + distance + ahead
            runs.append((at - back, last_end, distance))
    return np.array(runs, dtype=np.int64).reshape(-1, 3)


def collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by blanks, each run cut down to its first period.  ``runs`` has start, length and period."""
    gone = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist() if len(runs) else range(len(words))
    return b" ".join([words[i] for i in kept]).decode()


def _documents(doc_ids: pa.Array, runs: list[np.ndarray], texts: list[list[bytes]]) -> pa.RecordBatch:
    rows = [[{"start": s, "length": n, "period": p} for s, n, p in found.tolist()] for found in runs]
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(list(map(len, texts)), pa.int64()), pa.array(rows, RUN_TYPE),
         pa.array([collapsed(words, found) for words, found in zip(texts, runs)], pa.string())],
        ["doc_id", "n_words", "runs", "collapsed_text"])


def _solve_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Short documents: their runs and what is left of them."""
    for batch in batches:
        column = text_column(batch)
        for start, end in text_slices(column):
            texts = [text.encode().split() for text in column[start:end].to_pylist()]
            words, begins = word_numbers(texts)
            found = find_runs(words, max(map(len, texts)) // LEAST_PERIODS)
            found = found[found[:, 1] - found[:, 0] >= LEAST_WORDS]
            found = found[np.lexsort((found[:, 2], found[:, 0]))]
            owner = np.searchsorted(begins, found[:, 0], "right") - 1
            found = np.column_stack([found[:, 0] - begins[owner], found[:, 1] - found[:, 0], found[:, 2]])
            cuts = np.searchsorted(owner, np.arange(end - start + 1))
            yield _documents(batch.column("doc_id")[start:end], [found[a:b] for a, b in zip(cuts, cuts[1:])], texts)


def tiles(count: int, tile_words: int) -> Iterator[tuple[int, int, int, int]]:
    """Shortest and longest period, first word and end of the tiles for a text of ``count`` words.

    Tiles of one octave overlap by four of its longest periods and a word, so any four periods lie
    in one of them, and so do the next four, one word on.
    """
    shortest = 1
    while LEAST_PERIODS * shortest <= count:
        longest = tile_words // TILE_PERIODS if tile_words < count else count // LEAST_PERIODS
        step = tile_words - LEAST_PERIODS * longest - 1
        first = 0
        while True:
            yield shortest, longest, first, min(count, first + tile_words)
            if first + tile_words >= count:
                break
            first += step
        shortest, tile_words = longest + 1, 2 * tile_words


def _cut(batches: Iterator[pa.RecordBatch], tile_words: int) -> Iterator[pa.RecordBatch]:
    """Long documents as tiles of word numbers."""
    for batch in batches:
        for key, text in zip(batch.column("text_key").to_pylist(), text_column(batch)):
            words = word_numbers([text.as_buffer().to_pybytes().split()])[0][:-1].astype(np.int32)
            for shortest, longest, first, end in tiles(len(words), tile_words):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key]), *(pa.array([value], pa.int64()) for value in (shortest, longest, first)), pa.array([words[first:end].tobytes()])],
                    ["text_key", "shortest", "longest", "first", "words"])


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            found = find_runs(np.frombuffer(row["words"], dtype=np.int32).astype(np.int64), row["longest"])
            found = found[found[:, 2] >= row["shortest"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["text_key"]] * len(found), pa.string()), pa.array(found[:, 0] + row["first"]),
                 pa.array(found[:, 1] + row["first"]), pa.array(found[:, 2])], ["text_key", "start", "end", "period"])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.encode().split() for text in text_column(batch).to_pylist()]
        runs = [np.array([(run["start"], run["length"], run["period"]) for run in row or ()], dtype=np.int64).reshape(-1, 3)
                for row in batch.column("runs").to_pylist()]
        yield _documents(batch.column("doc_id"), runs, texts)


def stitched(fragments: DataFrame) -> DataFrame:
    """Whole runs of each text from the parts that its tiles hold.

    Two parts of one run have at least a period of words in common, as two runs of one period never have.
    """
    one = Window.partitionBy("text_key", "period").orderBy("start", "end")
    before = F.max("end").over(one.rowsBetween(Window.unboundedPreceding, -1))
    parts = fragments.withColumn("new", (before.isNull() | (before < F.col("start") + F.col("period"))).cast("int"))
    numbered = parts.withColumn("run", F.sum("new").over(one.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("text_key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start")
    return (runs.filter(length >= LEAST_WORDS).groupBy("text_key")
            .agg(F.array_sort(F.collect_list(F.struct("start", length.alias("length"), "period"))).alias("runs")))


def find_periodic_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, its ``runs`` and ``collapsed_text``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are what ASCII white
    space parts.  ``runs`` holds start (a word number), length and period in words, by start and
    then length (runs of one start differ in both alike); ``collapsed_text`` has the words, joined by single
    blanks, without what any run repeats after its first period.  Null and empty texts have no words
    and no runs.  Texts of more than ``tile_words`` bytes are solved in tiles, with the same result.
    Rows that repeat a ``doc_id`` are kept, each with its own runs.
    """
    texts = docs.select("doc_id", "text")
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > tile_words
    schema = f"doc_id long, n_words long, runs {RUNS}, collapsed_text string"
    short = texts.filter(~is_long).mapInArrow(_solve_whole, schema)
    long = texts.filter(is_long).withColumn("text_key", F.sha2("text", 256))
    parts = (long.mapInArrow(lambda batches: _cut(batches, tile_words), "text_key string, shortest long, longest long, first long, words binary")
             .repartition("text_key", "shortest", "first")
             .mapInArrow(_solve_tiles, "text_key string, start long, end long, period long"))
    runs = stored(stitched(parts), "periodic-runs")
    return short.unionByName(long.join(runs, "text_key", "left").select("doc_id", "text", "runs").mapInArrow(_collapse, schema))
