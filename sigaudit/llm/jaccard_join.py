"""Similarity self-join of texts on word n-grams: a MinHash LSH forest and exact verification.

1. Each text gets MinHash labels in several trees.  A tree is a trie of labels in
   sorted order; texts that share a prefix of a label sit under one of its nodes.
   The matched prefix starts at full length and is shortened until a pair at the
   similarity threshold meets in at least one tree with the target probability.
2. Texts that meet anywhere form a family.  Only families are looked at again.
3. Inside a family every pair is verified on the full n-gram sets.  A family larger
   than a block is cut into blocks and each pair of blocks is one piece of work, so no
   task holds a whole family.  A task returns a count of links for each text and the
   texts it connects, never the pairs.

Texts with the same words in the same order are one text throughout, so a text that
is copied a million times is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigaudit.llm.components import connected_components
from sigaudit.llm.hashed_tokens import mixed, text_column, text_slices, token_hashes
from sigaudit.llm.storage import stored

NGRAM = 5
THRESHOLD = 0.8
TREES = 14
LABEL_LENGTH = 8
RECALL = 0.9999
#: Texts of a family that one side of a task holds.
BLOCK = 500
#: Distinct n-grams that are compared at once inside a block.
COLUMNS = 8_192


def matched_prefix(threshold: float, trees: int, longest: int, recall: float) -> int:
    """The longest prefix by which a pair at ``threshold`` still meets with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def ngram_hashes(texts: pa.StringArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams, and the index of each text's first one, ending with their number.

    A text with fewer than ``size`` words has one n-gram of all its words.
    """
    words, bounds = token_hashes(texts)
    counts = np.diff(bounds)
    left = np.repeat(bounds[1:], counts) - np.arange(len(words))
    grams, factor = np.zeros(len(words), dtype=np.uint64), 1
    for i in range(size):
        here = words[i:] * np.uint64(factor)
        here[left[:len(here)] <= i] = 0
        grams[:len(here)] += here
        factor = factor * 0x9E3779B97F4A7C15 % (1 << 64)
    full = (left >= size) | (left == np.repeat(counts, counts))
    return mixed(grams[full]), np.concatenate([[0], np.cumsum(np.where(counts, np.maximum(1, counts - size + 1), 0))])


def _sign(batches: Iterator[pa.RecordBatch], size: int, trees: int, prefix: int) -> Iterator[pa.RecordBatch]:
    """For each text two digests of its n-gram sequence and its trie node in every tree."""
    rng = np.random.default_rng(7)
    factors = rng.integers(1 << 62, size=trees * prefix).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(1 << 62, size=trees * prefix).astype(np.uint64)
    for batch in batches:
        texts = text_column(batch)
        digests, nodes = np.zeros((2, len(texts)), dtype=np.uint64), np.zeros((len(texts), trees), dtype=np.uint64)
        for start, end in text_slices(texts):
            grams, bounds = ngram_hashes(texts[start:end], size)
            filled = np.flatnonzero(np.diff(bounds))
            if not len(filled):
                continue
            first, rows = bounds[filled], start + filled
            place = np.arange(len(grams), dtype=np.uint64) - np.repeat(first, np.diff(bounds)[filled]).astype(np.uint64)
            digests[0, rows] = np.add.reduceat(mixed(grams + place), first)
            digests[1, rows] = np.add.reduceat(mixed(grams ^ (place << np.uint64(32))), first)
            for tree in range(trees):
                node = np.full(len(filled), tree + 1, dtype=np.uint64)
                for k in range(tree * prefix, (tree + 1) * prefix):
                    node = mixed(node + np.minimum.reduceat((grams ^ shifts[k]) * factors[k], first))
                nodes[rows, tree] = node
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(d.view(np.int64)) for d in digests),
             pa.FixedSizeListArray.from_arrays(pa.array(nodes.view(np.int64).ravel()), trees).cast(pa.list_(pa.int64()))],
            ["doc_id", "digest_a", "digest_b", "nodes"])


def similar_pairs(texts: pa.StringArray, size: int, threshold: float) -> np.ndarray:
    """A symmetric table of the pairs of texts whose n-gram sets have that Jaccard similarity or more."""
    grams, owners, counts = [], [], np.zeros(len(texts))
    for start, end in text_slices(texts):
        found, bounds = ngram_hashes(texts[start:end], size)
        owner = np.repeat(np.arange(start, end), np.diff(bounds))
        order = np.lexsort((owner, found))
        found, owner = found[order], owner[order]
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        grams.append(found[new])
        owners.append(owner[new])
        counts += np.bincount(owner[new], minlength=len(texts))
    distinct, columns, uses = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    # N-grams of one text only cannot add to any intersection.
    shared = np.flatnonzero(uses > 1)
    number = np.full(len(distinct), -1)
    number[shared] = np.arange(len(shared))
    columns, owner = number[columns], np.concatenate(owners)
    common = np.zeros((len(texts), len(texts)), dtype=np.float32)
    order = np.argsort(columns, kind="stable")
    for first in range(0, len(shared), COLUMNS):
        some = order[slice(*np.searchsorted(columns, (first, first + COLUMNS), sorter=order))]
        table = np.zeros((len(texts), min(COLUMNS, len(shared) - first)), dtype=np.float32)
        table[owner[some], columns[some] - first] = 1
        common += table @ table.T
    either = counts[:, None] + counts[None, :] - common
    return (common >= threshold * either - 1e-6) & (either > 0)


def _verify(part: pa.Table, size: int, threshold: float) -> pa.Table:
    """Links and components among the texts of one part: a block, or two blocks against each other."""
    part = part.combine_chunks()
    blocks, node = part["block"].to_numpy(), part["node"].to_numpy()
    linked = similar_pairs(part["text"].chunk(0).fill_null("") if len(part) else pa.array([], pa.string()), size, threshold)
    if part["low"][0].as_py() != part["high"][0].as_py():
        linked &= blocks[:, None] != blocks[None, :]
    np.fill_diagonal(linked, False)
    root = node.copy()
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    return pa.table({"node": node, "links": linked.sum(axis=1).astype(np.int64), "root": root})


def join_similar_texts(docs: DataFrame, size: int = NGRAM, threshold: float = THRESHOLD, trees: int = TREES,
                       recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """One row per document with its class of similar texts and its number of links.

    Columns: ``doc_id``; ``text_id``, the smallest ``doc_id`` with the same words;
    ``class_id``, the smallest ``text_id`` that a chain of links leads to; ``links``, the
    number of other texts with a Jaccard similarity of ``threshold`` or more; ``copies``,
    the documents with the same words.  Case and blanks do not matter.  Texts without
    words, null ones among them, are copies of each other without links.  Rows that share
    a ``doc_id`` count as one document wherever links are counted.  An empty table gives
    an empty result.
    """
    prefix = matched_prefix(threshold, trees, LABEL_LENGTH, recall)
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _sign(batches, size, trees, prefix),
        "doc_id long, digest_a long, digest_b long, nodes array<long>"), "forest-signatures")
    texts = stored(signed.groupBy("digest_a", "digest_b").agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies"),
                                                              F.any_value("nodes").alias("nodes"))
                   .filter("text_id IS NOT NULL"), "forest-texts")

    under = texts.filter("digest_a <> 0 OR digest_b <> 0").select("text_id", F.explode("nodes").alias("trie_node"))
    meeting = under.groupBy("trie_node").agg(F.min("text_id").alias("first"), F.max("text_id").alias("last")).filter("first < last")
    # Under each trie node all texts belong with its first.  A text keeps one link, to the
    # smallest of its firsts, and the few distinct firsts are linked among themselves.
    stars = (under.join(meeting, "trie_node").groupBy("text_id")
             .agg(F.min("first").alias("a"), F.collect_set("first").alias("firsts")))
    families = connected_components(stars.select("a", F.explode(F.array_union("firsts", F.array("text_id"))).alias("b")))

    sizes = families.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("blocks"))
    placed = families.join(sizes, "root").select(
        "node", F.col("root").alias("family"), "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    # The families grow with the corpus, so they are never broadcast.
    parts = (docs.select("doc_id", "text").join(placed.hint("merge"), F.col("doc_id") == F.col("node")).drop("doc_id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "text", "block", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    verified = stored(parts.groupBy("family", "low", "high").applyInArrow(
        lambda part: _verify(part, size, threshold), "node long, links long, root long"), "forest-links")

    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(verified.select(F.col("root").alias("a"), F.col("node").alias("b")))
    known = links.join(classes, "node", "left").select("node", "links", "root")
    by_text = texts.join(known, F.col("text_id") == F.col("node"), "left").select(
        "digest_a", "digest_b", "text_id", F.coalesce("root", "text_id").alias("class_id"),
        F.coalesce("links", F.lit(0).cast("long")).alias("links"), "copies")
    return signed.select("doc_id", "digest_a", "digest_b").join(by_text, ["digest_a", "digest_b"]).select(
        "doc_id", "text_id", "class_id", "links", "copies")


def one_of_each_class(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each class of similar texts, the one with the smallest ``doc_id``."""
    dropped = join_similar_texts(docs, **options).filter("doc_id <> class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
