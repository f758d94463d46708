"""Removal of passages that an earlier document has already.

A byte goes when it lies in a string of 50 bytes that also starts in a document with a
smaller id.  Comparing all such strings would shuffle many times the corpus, so they
are narrowed down first:

1. Every string is named by its anchor, the smallest hash of the 32-byte pieces inside
   it.  Equal strings have equal anchors, and neighbouring strings mostly share theirs:
   a document falls into stretches of strings with one anchor.
2. Only stretches whose anchor two documents share are looked at again.  Of equal
   stretches, all but the first document's go whole.
3. Where the stretches of one anchor differ, as they do at the ends of a passage, the
   first copy of each is compared string by string.

Each step reads the texts again and picks what it needs by a bit filter over the step
before, so only hashes and places are shuffled and stored, never the texts.  What a filter
lets pass in vain is told apart by the comparison that follows.

All groupings are merged inside each task first, so a passage that many documents share
is spread like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigaudit.llm.bit_filter import bit_filter, passes
from sigaudit.llm.hashed_tokens import mixed, powers, text_bytes, text_column, text_slices
from sigaudit.llm.storage import discard, stored

#: Length in bytes of the strings that are compared, and of the pieces that anchor them.
LENGTH = 50
PIECE = 32
#: Text bytes that are worked on at once, which bounds the arrays of a task.
WORKING_BYTES = 1 << 18
#: Places in a text that share a row: one for each bit of a long number.
BLOCK = 64
#: Bits in a filter for each of its members, and the most bits of a filter.
FILTER_BITS, MOST_BITS = 16, 1 << 29


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position that has as many after it."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(max(WORKING_BYTES, 1 << (len(data) - 1).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * down[:count])


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring strings of a text with one anchor: the anchor, the text's number, where they begin in ``data`` and their number."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), *(np.zeros(0, dtype=np.int64),) * 3
    anchors = smallest_in_window(string_hashes(data, PIECE), length - PIECE + 1)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    inside = np.arange(count) + length <= offsets[owner + 1]
    new = np.ones(count, dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    begins = np.flatnonzero(new)
    sizes = np.diff(begins, append=count)[inside[begins]]
    begins = begins[inside[begins]]
    return anchors[begins], owner[begins], begins, sizes


def stretch_keys(strings: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each stretch, made from the hashes of its ``strings`` in their order."""
    up, down = powers(max(WORKING_BYTES, 1 << len(strings).bit_length()))
    sums = np.zeros(len(strings) + 1, dtype=np.uint64)
    np.cumsum(strings * up[:len(strings)], out=sums[1:])
    return mixed((sums[begins + sizes] - sums[begins]) * down[begins])


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The anchors of every document, each about once."""
    for batch in batches:
        texts = text_column(batch)
        for start, end in text_slices(texts, WORKING_BYTES):
            anchors, owner, _, _ = stretches(*text_bytes(texts[start:end]), length)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), batch.column("doc_id").take(pa.array(start + owner))],
                                             ["anchor", "doc_id"])


def _shared_stretches(batches: Iterator[pa.RecordBatch], length: int, shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """The stretches of every document whose anchor passes the filter."""
    for batch in batches:
        texts = text_column(batch)
        for start, end in text_slices(texts, WORKING_BYTES):
            data, offsets = text_bytes(texts[start:end])
            found = stretches(data, offsets, length)
            likely = passes(shared.value, found[0])
            anchors, owner, begins, sizes = (column[likely] for column in found)
            keys, rows = stretch_keys(string_hashes(data, length), begins, sizes), pa.array(start + owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(keys.view(np.int64)), batch.column("doc_id").take(rows),
                 batch.column("text_key").take(rows), pa.array(begins - offsets[owner]), pa.array(sizes)],
                ["anchor", "part_key", "doc_id", "text_key", "place", "strings"])


def _strings(batches: Iterator[pa.RecordBatch], length: int, shared: Broadcast, rivals: Broadcast, repeated: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """The strings of stretches that pass the filters ``shared`` and ``rivals``; only those that pass ``repeated`` too, if it is given."""
    for batch in batches:
        texts, doc_ids = text_column(batch), batch.column("doc_id").to_numpy().view(np.uint64)
        for start, end in text_slices(texts, WORKING_BYTES):
            data, offsets = text_bytes(texts[start:end])
            anchors, owner, begins, sizes = stretches(data, offsets, length)
            hashes = string_hashes(data, length)
            likely = passes(shared.value, anchors) & passes(rivals.value, stretch_keys(hashes, begins, sizes) ^ doc_ids[start + owner])
            anchors, owner, begins, sizes = anchors[likely], owner[likely], begins[likely], sizes[likely]
            stretch = np.repeat(np.arange(len(sizes)), sizes)
            at = np.arange(len(stretch)) + (begins - np.cumsum(sizes) + sizes)[stretch]
            if repeated is not None:
                wanted = passes(repeated.value, hashes[at])
                stretch, at = stretch[wanted], at[wanted]
            rows = pa.array(start + owner[stretch])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[stretch].view(np.int64)), pa.array(hashes[at].view(np.int64)), batch.column("doc_id").take(rows),
                 batch.column("text_key").take(rows), pa.array(at - offsets[owner[stretch]])],
                ["anchor", "string", "doc_id", "text_key", "place"])


def without_strings(data: bytes, blocks: np.ndarray, begins: np.ndarray, length: int) -> tuple[bytes, int]:
    """``data`` without the strings that :func:`places_by_block` lists, and the number of runs taken out."""
    if not len(blocks):
        return data, 0
    begun = np.zeros((len(data) // BLOCK + 1, BLOCK), dtype=np.uint8)
    begun[blocks] = np.unpackbits(begins.astype("<i8").view(np.uint8), bitorder="little").reshape(-1, BLOCK)
    begun = np.cumsum(begun.ravel()[:len(data)], dtype=np.int64)
    gone = begun > 0
    gone[length:] = begun[length:] > begun[:-length]
    return np.frombuffer(data, dtype=np.uint8)[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = text_column(batch)
        for start, end in text_slices(texts, WORKING_BYTES):
            part, rows = batch.slice(start, end - start), []
            for text, *found in zip(texts[start:end], part.column("blocks"), part.column("begins")):
                data = text.as_buffer().to_pybytes()
                kept, runs = without_strings(data, *(np.array(column.values or [], dtype=np.int64) for column in found), length)
                rows.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*rows), kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: what is left of its text when earlier documents' passages are taken out.

    Columns: ``doc_id``; ``n_bytes`` of the text; ``n_removed`` bytes in ``n_spans`` runs;
    ``kept_sha256`` of the remaining bytes; and ``kept_text``, these bytes as text (a character
    cut in two is left out).  Null texts count as empty; shorter texts than ``length`` stay
    whole.  A repetition inside one document stays, and so do rows that repeat a ``doc_id``.
    """
    # Null texts have the hash seed as their key, so they join like any other.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    repeated = repeated_strings(texts, length)
    return (texts.join(repeated.hint("merge"), ["doc_id", "text_key"], "left")
            .select("doc_id", "text", F.col("found.block").alias("blocks"), F.col("found.begins").alias("begins"))
            .mapInArrow(lambda batches: _remove(batches, length),
                        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"))


def places_by_block(spans: DataFrame) -> DataFrame:
    """For each text where strings begin: ``found`` has a bit for every place, in blocks of 64 places.

    ``spans`` has the first ``place`` of neighbouring strings and their number.  However many and however often
    listed, they take no more room than an eighth of the text and a number for each block.
    """
    first = F.greatest(F.col("place") - F.col("block") * BLOCK, F.lit(0))
    after = F.least(F.col("place") + F.col("strings") - F.col("block") * BLOCK, F.lit(BLOCK))
    blocks = F.sequence(F.shiftright("place", 6), F.shiftright(F.col("place") + F.col("strings") - 1, 6))
    spans = spans.select("*", F.explode(blocks).alias("block")).select("*", first.cast("int").alias("first"), after.cast("int").alias("after"))
    bits = F.expr(f"shiftleft(shiftrightunsigned(-1L, {BLOCK} - (after - first)), first)")
    return (spans.select("doc_id", "text_key", "block", bits.alias("bits")).repartition("doc_id", "text_key")
            .groupBy("doc_id", "text_key", "block").agg(F.bit_or("bits").alias("begins"))
            .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("block", "begins")).alias("found")))


def repeated_strings(texts: DataFrame, length: int) -> DataFrame:
    """For each text the places of all strings that an earlier document has, as :func:`places_by_block` gives them."""
    spark = texts.sparkSession
    texts = texts.filter("doc_id IS NOT NULL")  # neither earlier nor later than any other
    several = stored(texts.select("doc_id", "text").mapInArrow(lambda batches: _anchors(batches, length), "anchor long, doc_id long")
                     .groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                     .filter("first < last").select("anchor"), "anchors-of-several")
    shared = spark.sparkContext.broadcast(bit_filter(several, "anchor", FILTER_BITS, MOST_BITS))
    discard(several)
    found = stored(texts.mapInArrow(lambda batches: _shared_stretches(batches, length, shared),
                                    "anchor long, part_key long, doc_id long, text_key long, place long, strings long"), "shared-stretches")

    # The anchor and the key together name a stretch, as the anchor and the hash of a string name that.
    parts = stored(found.groupBy("anchor", "part_key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "different-stretches")
    whole = stored(found.join(parts.filter("first < last").drop("last"), ["anchor", "part_key"]).filter("doc_id > first")
                   .select("doc_id", "text_key", "place", "strings"), "repeated-stretches")
    discard(found)

    differing = parts.groupBy("anchor").agg(F.min("part_key").alias("a"), F.max("part_key").alias("b")).filter("a < b").select("anchor")
    copies = stored(parts.join(differing, "anchor").select(F.col("part_key").bitwiseXOR(F.col("first")).alias("copy")), "rival-stretches")
    discard(parts)
    rivals = spark.sparkContext.broadcast(bit_filter(copies, "copy", FILTER_BITS, MOST_BITS))
    discard(copies)
    kinds = "anchor long, string long, doc_id long, text_key long, place long"
    earliest = stored(texts.mapInArrow(lambda batches: _strings(batches, length, shared, rivals), kinds)
                      .groupBy("anchor", "string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                      .filter("first < last").drop("last"), "repeated-strings")
    repeated = spark.sparkContext.broadcast(bit_filter(earliest, "string", FILTER_BITS, MOST_BITS))
    single = (texts.mapInArrow(lambda batches: _strings(batches, length, shared, rivals, repeated), kinds)
              .join(earliest, ["anchor", "string"]).filter("doc_id > first")
              .select("doc_id", "text_key", "place", F.lit(1).cast("long").alias("strings")))
    found = stored(places_by_block(whole.unionByName(single)), "repeated-places")
    for table in (whole, earliest):
        discard(table)
    for sent in (shared, rivals, repeated):
        sent.destroy()
    return found
