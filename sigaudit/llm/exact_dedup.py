"""Exact duplicates through an extendible-hash index kept in shared files.

Texts are equal when they are identical after every run of blanks becomes one
space.  The index maps a 64-bit hash of the text to the document that stays:

1. Equal texts are merged by a grouping on hash and text.  Spark compares the
   text bytes there, and merges copies inside each task first, so a text that
   makes up a third of the corpus reaches the shuffle as one row a task.
2. A directory is addressed by the leading bits of the hash.  It doubles while
   one of its buckets holds more entries than a page; only that bucket splits.
3. Each owner task takes a range of buckets and keys and chains the entries
   whose hashes collide.  The chained pages are the index, stored in key order.
4. Every document looks up its hash and follows the chain to its own text,
   known there by its SHA-256.

Shuffled besides the distinct texts are only hashes, digests and identifiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigaudit.llm.storage import stored

#: Index entries that one bucket holds before it splits.
PAGE_ENTRIES = 100_000
#: Leading hash bits that the directory can use: at most 4,096 directory slots.
DIRECTORY_BITS = 12

BLANKS = r"[\x20\x09-\x0D]+"


def blank_normalised(text: Column) -> Column:
    """The text with each run of blanks as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def split_buckets(entries_per_slot: dict[int, int], page_entries: int, max_bits: int) -> list[int]:
    """The bucket of every directory slot after all splits.

    ``entries_per_slot`` counts entries by the leading ``max_bits`` bits of their
    key.  The directory starts with one slot and doubles until every bucket fits a
    page or all bits are used; a bucket is numbered by the first slot it covers.
    """
    bits, buckets, finished = 0, [0], set()
    while bits <= max_bits:
        width = 1 << (max_bits - bits)
        for slot, first in enumerate(buckets):
            if first not in finished:
                held = sum(entries_per_slot.get(i, 0) for i in range(slot * width, (slot + 1) * width))
                if held <= page_entries or bits == max_bits:
                    finished.add(first)
        if len(finished) == len(set(buckets)):
            break
        bits += 1
        half = width >> 1
        buckets = [first if first in finished else slot * half
                   for slot, first in enumerate(b for b in buckets for _ in range(2))]
    width = 1 << (max_bits - bits)
    return [first for first in buckets for _ in range(width)]


def build_index(docs: DataFrame, page_entries: int = PAGE_ENTRIES,
                directory_bits: int = DIRECTORY_BITS) -> DataFrame:
    """The stored index: ``bucket``, ``key`` and the ``chain`` of texts with that key."""
    texts = docs.select(F.col("doc_id"), blank_normalised(F.col("text")).alias("text"))
    entries = stored(
        texts.groupBy(F.xxhash64("text").alias("key"), "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"),
        "exact-entries")
    slot = F.shiftrightunsigned("key", 64 - directory_bits).cast("int")
    counts = {row["slot"]: row["count"] for row in entries.groupBy(slot.alias("slot")).count().collect()}
    buckets = ",".join(map(str, split_buckets(counts, page_entries, directory_bits)))
    directory = F.split(F.lit(buckets), ",").cast("array<int>")
    pages = (entries.withColumn("bucket", F.get(directory, slot))
             .repartitionByRange("bucket", "key")
             .groupBy("bucket", "key")
             .agg(F.collect_list(F.struct("digest", "keep_id", "group_size")).alias("chain")))
    return stored(pages, "exact-index")


def exact_duplicates(docs: DataFrame, page_entries: int = PAGE_ENTRIES,
                     directory_bits: int = DIRECTORY_BITS) -> DataFrame:
    """One row per document: the document that stays for its text, and whether it is this one.

    Columns: ``doc_id``, ``keep_id`` (smallest ``doc_id`` with the text), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.  Null texts count as empty and
    are equal to each other.  A row repeated with the same ``doc_id`` is counted, and
    each repetition gets the same answer.  Other columns of ``docs`` are not read; an
    empty table gives an empty result.
    """
    index = build_index(docs, page_entries, directory_bits)
    text = docs.select("doc_id", blank_normalised(F.col("text")).alias("text"))
    wanted = text.select("doc_id", F.xxhash64("text").alias("key"), F.unhex(F.sha2("text", 256)).alias("digest"))
    found = wanted.join(index.select("key", "chain"), "key").withColumn(
        "entry", F.filter("chain", lambda entry: entry["digest"] == F.col("digest"))[0])
    return found.select("doc_id", F.col("entry.keep_id").alias("keep_id"), F.col("entry.group_size").alias("group_size"),
                        (F.col("doc_id") == F.col("entry.keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text another document with a smaller id has."""
    dropped = exact_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
