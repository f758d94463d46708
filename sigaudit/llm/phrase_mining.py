"""Phrases whose words come together far more often than by chance.

Counting all phrases of up to five words would shuffle several times the corpus, and nearly all of
them are rare.  A phrase can only be frequent if both phrases one word shorter
are, and dynamic itemset counting uses that without a separate pass for each length:

* The corpus is dealt into shards, which are scanned in turn, over and over.
* The first cycle counts words.  As soon as the two shorter phrases inside a longer one have
  reached the threshold, counting the longer one starts with the next shard.
* A phrase is done when it has been counted in every shard once.  Scanning ends when no
  phrase is left that is being counted.

Texts are turned into word hashes once, so that later scans only read numbers.  A scan
knows the phrases that reached the threshold by a bit filter of bounded size.  It lets a few
others pass, which are counted in vain.

Most phrases that are counted turn out to be rare, so these scans count short hashes instead of
phrases, which takes a fraction of the space.  Phrases that share one seem more frequent than they are.
One last scan therefore counts exactly the phrases whose hash reached the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigaudit.llm.bit_filter import bit_filter, passes
from sigaudit.llm.hashed_tokens import BYTE_VALUES, mixed, powers, text_bytes, text_column, text_slices
from sigaudit.llm.storage import discard, stored

#: Occurrences that make a phrase a candidate, its most words, and the phrases reported for a language.
LEAST_COUNT = 100
LONGEST = 5
TOP = 2000
#: Parts of the corpus that are scanned in turn.
SHARDS = 3
UNKNOWN_LANGUAGE = "und"
#: Bits in a scan's filter for each phrase that reached the threshold.
FILTER_BITS = 64
#: Words of the corpus for each part of the hashes, whose counts are added up together.
PART_WORDS = 1 << 21
COUNTS = "part int, slot int, names binary, counts binary"

#: Text bytes that are hashed at once, and that share a stored row.
WORKING_BYTES, ROW_BYTES = 1 << 18, 1 << 20
WORD_BYTES = 8
ODD = np.uint64(0x9E3779B97F4A7C15)
BLANK, WORD, MARK = 0, 1, 2
KINDS = np.full(256, WORD, dtype=np.uint8)
KINDS[[0x20, 0x09]] = BLANK
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = MARK


def words_of(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words: their hashes (never 0), first bytes and ends, and whether a mark or the text's start comes before."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, dtype=np.uint64), *(np.zeros(0, dtype=np.int64),) * 2, np.zeros(0, dtype=bool)
    kind = KINDS[data]
    new_text = np.zeros(len(data) + 1, dtype=bool)
    new_text[offsets[:-1]] = True
    edge = np.ones(len(data) + 1, dtype=bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge |= new_text
    edges = np.flatnonzero(edge)
    is_word = kind[edges[:-1]] == WORD
    starts, ends = edges[:-1][is_word], edges[1:][is_word]
    up, down = powers(max(WORKING_BYTES, 1 << (len(data) - 1).bit_length()))
    terms = BYTE_VALUES[data]
    terms *= up[:len(data)]
    hashes = mixed(np.add.reduceat(terms, edges[:-1])[is_word] * down[starts])
    breaks = np.cumsum((kind == MARK) | new_text[:-1])[starts]
    apart = np.ones(len(starts), dtype=bool)
    apart[1:] = breaks[1:] != breaks[:-1]
    return np.maximum(hashes, np.uint64(1)), starts, ends, apart


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each language in a stretch of documents, as hashes with a 0 wherever a phrase ends."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            texts = text_column(batch.filter(pc.equal(batch.column("lang"), lang)))
            for first, last in text_slices(texts, ROW_BYTES):
                rows, count = [], 0
                for start, end in text_slices(texts[first:last], WORKING_BYTES):
                    hashes, _, _, apart = words_of(texts[first + start:first + end])
                    rows.append(np.zeros(len(hashes) + int(apart.sum()), dtype=np.uint64))
                    rows[-1][np.arange(len(hashes)) + np.cumsum(apart)] = hashes
                    count += len(hashes)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()]), pa.array([np.concatenate(rows).tobytes()]), pa.array([count])], ["lang", "words", "n"])


def different_phrases(words: np.ndarray, names: np.ndarray, at: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A place for each different phrase of ``length`` words among those that start ``at``, and its number of places."""
    while len(at):
        _, first, inverse, counts = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        places = at[first]
        same = np.ones(len(at), dtype=bool)
        for i in range(length):
            same &= words[at + i] == words[places + i][inverse]
        if not same.all():
            counts = np.bincount(inverse[same], minlength=len(first))
        yield places, counts
        at, names = at[~same], names[~same]  # different phrases with one hash


def _next_phrases(words: np.ndarray, at: np.ndarray, names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases one word longer than those of ``length`` words ``at`` some places, where another begins at the next word.

    Gives the index of the first of both, and the places and hashes of the longer phrases.
    """
    both = np.flatnonzero(at[1:] == at[:-1] + 1)
    return both, at[both], mixed(names[both] * ODD + words[at[both] + length])


def _counted_names(words: np.ndarray, filters: Broadcast | None, count_words: bool, longest: int) -> Iterator[np.ndarray]:
    """The hash of every phrase that is being counted, once for each occurrence."""
    at = np.flatnonzero(words)
    names = words[at]
    if count_words:
        yield names
    if filters is None:
        return
    frequent, recent = filters.value
    for length in range(1, longest):
        reached = passes(frequent, names)
        at, names = at[reached], names[reached]
        fresh = passes(recent, names)
        both, at, names = _next_phrases(words, at, names, length)
        yield names[fresh[both] | fresh[both + 1]]


def _count_names(batches: Iterator[pa.RecordBatch], filters: Broadcast | None, count_words: bool, longest: int, parts: int, slot: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of the phrases that are being counted, by 32 bits of their hash; further bits choose the part."""
    for batch in batches:
        names = [found for row in batch.column("words")
                 for found in _counted_names(np.frombuffer(row.as_buffer(), dtype=np.uint64), filters, count_words, longest)]
        names, counts = np.unique(np.concatenate([*names, np.zeros(0, dtype=np.uint64)]) & np.uint64((parts << 32) - 1), return_counts=True)
        part = (names >> np.uint64(32)).astype(np.int32)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        offsets = pa.py_buffer((np.append(first, len(names)) * 4).astype(np.int32))
        columns = [pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, pa.py_buffer(values.astype(np.uint32))]) for values in (names, counts)]
        yield pa.RecordBatch.from_arrays([pa.array(part[first]), pa.array(np.full(len(first), slot, dtype=np.int32)), *columns], ["part", "slot", "names", "counts"])


def _add_counts(group: pa.Table, step: int, least: int, n_shards: int) -> pa.Table:
    """One part's counts for each of the last shards, and in slot ``n_shards`` the step at which a phrase reached ``least``.

    Counts above ``least`` are kept as ``least``.
    """
    slots = []
    for slot in range(n_shards + 1):
        rows = group.filter(pc.equal(group.column("slot"), slot))
        names, counts = (np.frombuffer(b"".join(rows.column(name).to_pylist()), dtype=np.uint32) for name in ("names", "counts"))
        slots.append(_summed(names, counts, least) if slot < n_shards else (names, counts))
    names, sums = _summed(*map(np.concatenate, zip(*slots[:-1])), least)
    reached, steps = slots[-1]
    new = np.setdiff1d(names[sums >= least], reached)
    slots[-1] = np.concatenate([reached, new]), np.concatenate([steps, np.full(len(new), step, dtype=np.uint32)])
    return pa.table([pa.array([group.column("part")[0].as_py()] * len(slots), pa.int32()), pa.array(range(len(slots)), pa.int32()),
                     *(pa.array([values.tobytes() for values in column], pa.binary()) for column in zip(*slots))], ["part", "slot", "names", "counts"])


def _summed(names: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Each different name with the sum of its counts, or ``most`` if that is less."""
    names, inverse = np.unique(names, return_inverse=True)
    return names, np.minimum(np.bincount(inverse, counts, len(names)), most).astype(np.uint32)


def _reached_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each phrase that reached the threshold: the bits of its hash that are known, and the step."""
    for batch in batches:
        for part, names, steps in zip(*(batch.column(name).to_pylist() for name in ("part", "names", "counts"))):
            names = np.frombuffer(names, dtype=np.uint32).astype(np.int64) | part << 32
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.frombuffer(steps, dtype=np.uint32).astype(np.int32))], ["name", "reached"])


def _count_phrases(batches: Iterator[pa.RecordBatch], frequent: Broadcast, longest: int) -> Iterator[pa.RecordBatch]:
    """Phrases that pass a filter, as the hashes of their words, and their occurrences in each row."""
    for batch in batches:
        for lang, row in zip(batch.column("lang"), batch.column("words")):
            words = np.frombuffer(row.as_buffer(), dtype=np.uint64)
            at = np.flatnonzero(words)
            names = words[at]
            for length in range(1, longest + 1):
                reached = passes(frequent.value, names)
                at, names = at[reached], names[reached]
                for places, counts in different_phrases(words, names, at, length):
                    parts = np.stack([words[places + i] for i in range(length)], axis=1)
                    phrases = pa.FixedSizeBinaryArray.from_buffers(pa.binary(WORD_BYTES * length), len(places), [None, pa.py_buffer(parts.byteswap().tobytes())])
                    yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(places), pa.string()), phrases.cast(pa.binary()), pa.array(counts)], ["lang", "phrase", "n"])
                _, at, names = _next_phrases(words, at, names, length)


def _spell(batches: Iterator[pa.RecordBatch], wanted: Broadcast) -> Iterator[pa.RecordBatch]:
    """The letters of words that pass a filter."""
    for batch in batches:
        texts = text_column(batch)
        for start, end in text_slices(texts, WORKING_BYTES):
            hashes, starts, ends, _ = words_of(texts[start:end])
            data = text_bytes(texts[start:end])[0]
            hashes, first = np.unique(hashes, return_index=True)
            likely = passes(wanted.value, hashes)
            words = [data[a:b].tobytes().lower().decode() for a, b in zip(starts[first[likely]].tolist(), ends[first[likely]].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[likely].view(np.int64)), pa.array(words, pa.string())], ["hash", "word"])


def frequent_phrases(shards: DataFrame, least: int, longest: int, n_shards: int) -> DataFrame:
    """``lang``, ``phrase`` (its words' hashes) and count ``f`` of all phrases with ``least`` occurrences.

    ``shards`` has ``shard``, ``lang``, ``words`` and their number ``n``.  The counts of the last cycle are kept shard by
    shard.  Their sum equals a phrase's count when its cycle ends, or exceeds it where phrases share a hash.
    """
    spark = shards.sparkSession
    parts = 1 << ((shards.agg(F.sum("n")).first()[0] or 0) // PART_WORDS).bit_length()
    counts, filters, step = None, None, 0
    while True:
        step += 1
        slot = (step - 1) % n_shards
        scanned = (shards.filter(F.col("shard") == slot).select("words")
                   .mapInArrow(lambda batches, f=filters, c=step <= n_shards, s=slot: _count_names(batches, f, c, longest, parts, s), COUNTS))
        before = counts
        counts = stored((scanned if before is None else scanned.unionByName(before.filter(F.col("slot") != slot))).groupBy("part")
                        .applyInArrow(lambda group: _add_counts(group, step, least, n_shards), COUNTS), "phrase-counts")
        if before is not None:
            discard(before)
        if filters is not None:
            filters.destroy()
        frequent = counts.filter(F.col("slot") == n_shards).mapInArrow(_reached_names, "name long, reached int")
        recent = frequent.filter(F.col("reached") > step - n_shards)
        if step >= n_shards and not recent.count():
            break
        filters = spark.sparkContext.broadcast((bit_filter(frequent, "name", FILTER_BITS), bit_filter(recent, "name", FILTER_BITS)))
    likely = spark.sparkContext.broadcast(bit_filter(frequent, "name", FILTER_BITS))
    discard(counts)
    exact = stored(shards.select("lang", "words").mapInArrow(lambda batches: _count_phrases(batches, likely, longest), "lang string, phrase binary, n long")
                   .groupBy("lang", "phrase").agg(F.sum("n").alias("f")).filter(F.col("f") >= least), "frequent-phrases")
    likely.destroy()
    return exact


def _part(first: Column | int, count: Column | int) -> Column:
    """``count`` words of a phrase from its word number ``first`` (from 0) on."""
    return F.substring("phrase", F.lit(1) + F.lit(WORD_BYTES) * first, F.lit(WORD_BYTES) * count)


def score_phrases(frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """Every phrase of two words or more with its weakest cut, unless a longer phrase is as frequent.

    Numbers are decimals, so products are exact.
    """
    length = F.floor(F.octet_length("phrase") / WORD_BYTES).cast("int")
    longer = frequent.filter(F.octet_length("phrase") > WORD_BYTES).withColumn("length", length)
    # A phrase inside a much longer one lies inside one that is a word longer, and at least as frequent.
    covered = (longer.filter("length > 2").select("lang", F.col("f").alias("a"), F.explode(F.array(_part(0, F.col("length") - 1), _part(1, F.col("length") - 1))).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("a")))
    kept = longer.withColumnRenamed("f", "a").join(covered, ["lang", "phrase", "a"], "left_anti")
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(0, F.col("cut")).alias("head"), _part(F.col("cut"), F.col("length") - F.col("cut")).alias("tail"))
    heads = frequent.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = frequent.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang").withColumn(
        "score", F.expr("(1000 * cast(a AS decimal(17, 0)) * cast(n AS decimal(17, 0))) div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))"))
    weakest = F.min(F.struct("score", "cut", "l", "r"))
    return scored.groupBy("lang", "phrase", "a", "n").agg(weakest.alias("weakest")).select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def mine_collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP, n_shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language, by how much more often their parts meet than by chance.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text`` (null counts as empty); other
    columns are ignored.  Words are parted by blanks and tabs, capitals A to Z count as small letters, and no phrase goes
    across a mark (``. , ; : ! ?``) or a line end.  Repeated rows count each; an empty table gives no rows.

    Columns: ``lang``, ``rank`` from 1, ``phrase`` with single blanks, its count ``a``, the counts
    ``l`` and ``r`` of the two parts of its weakest cut, all words ``n`` of the language, and ``score``,
    1000 * a * n / (l * r) rounded down.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    shards = stored(texts.mapInArrow(_hash_words, "lang string, words binary, n long")
                    .withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(n_shards)).cast("int")), "phrase-shards", "shard")
    frequent = frequent_phrases(shards, least, longest, n_shards)
    scored = score_phrases(frequent, shards.groupBy("lang").agg(F.sum("n").alias("n")))
    # Phrases of one score and count are told apart by their letters, which come later.
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = stored(scored.withColumn("place", F.rank().over(by_score)).filter(F.col("place") <= top).drop("place"), "best-phrases")
    discard(shards)
    discard(frequent)

    numbers = F.transform(F.sequence(F.lit(0), F.floor(F.octet_length("phrase") / WORD_BYTES).cast("int") - 1), lambda i: _part(i, F.lit(1)))
    words = (best.select("lang", "phrase", F.posexplode(numbers).alias("place", "bytes"))
             .withColumn("hash", F.conv(F.hex("bytes"), 16, -10).cast("long")))
    wanted = spark.sparkContext.broadcast(bit_filter(words.select("hash").distinct(), "hash"))
    letters = stored(texts.select("text").mapInArrow(lambda batches: _spell(batches, wanted), "hash long, word string")
                     .groupBy("hash").agg(F.min("word").alias("word")), "phrase-words")
    wanted.destroy()
    spelled = words.join(letters, "hash").groupBy("lang", "phrase").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("letters"))
    ranked = best.join(spelled, ["lang", "phrase"]).drop("phrase").withColumnRenamed("letters", "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
