"""Quality by importance resampling with hashed n-gram models.

Two bags of hashed words and word pairs are counted: one over documents that were
labelled good (the target), one over the whole corpus (the raw text).  A document's
log weight is the sum, over its n-grams, of the log ratio of the two models.  With
Gumbel noise added, the ``k`` largest sums are a sample without replacement in
proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigaudit.functions.ranking import with_global_rank
from sigaudit.llm.hashed_tokens import MARKS_APART, mixed, text_column, text_slices, token_hashes
from sigaudit.llm.storage import stored

#: Hash buckets that the n-grams share.
BUCKETS = 10_000
#: Good documents that the target model is fitted on, at most.
TARGET_DOCUMENTS = 50_000


def ngram_buckets(texts: pa.StringArray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the number of the text each belongs to."""
    words, bounds = token_hashes(texts, MARKS_APART)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    together = owner[1:] == owner[:-1]
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])[together]
    grams = np.concatenate([words, pairs])
    return (grams % np.uint64(buckets)).astype(np.int64), np.concatenate([owner, owner[1:][together]])


def _count_ngrams(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Two counts for each bucket from a whole task: over all texts and over target texts."""
    raw, target = np.zeros(buckets, dtype=np.int64), np.zeros(buckets, dtype=np.int64)
    for batch in batches:
        texts, chosen = text_column(batch), batch.column("in_target").to_numpy(zero_copy_only=False)
        for start, end in text_slices(texts):
            grams, owner = ngram_buckets(texts[start:end], buckets)
            raw += np.bincount(grams, minlength=buckets)
            target += np.bincount(grams[chosen[start:end][owner]], minlength=buckets)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(raw), pa.array(target)],
                                     ["bucket", "raw", "target"])


def _score(batches: Iterator[pa.RecordBatch], log_ratio: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = text_column(batch)
        weights = []
        for start, end in text_slices(texts):
            grams, owner = ngram_buckets(texts[start:end], len(log_ratio))
            weights.append(np.bincount(owner, weights=log_ratio[grams], minlength=end - start))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.concatenate(weights) if weights else np.zeros(0))],
            ["doc_id", "log_weight"])


def resample_by_importance(docs: DataFrame, good: DataFrame, share: float, buckets: int = BUCKETS,
                           target_documents: int = TARGET_DOCUMENTS, seed: int = 29) -> DataFrame:
    """One row per document with its weight and whether the sample of ``share`` of all rows keeps it.

    ``good`` names target documents by ``doc_id``.  Columns: ``doc_id``, ``log_weight``,
    ``draw`` (log weight plus Gumbel noise), ``rank`` by ``draw`` from 1, and ``kept``.
    The noise depends on ``doc_id`` and ``seed`` only, so a rerun draws the same sample.
    Null and empty texts have no n-grams and weigh 0.  Repeated rows are drawn alike.
    Without target documents both models are equal and the sample is uniform.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    # At most target_documents identifiers, which bounds the broadcast below.
    target = (good.select("doc_id").distinct().orderBy(order, "doc_id").limit(target_documents)
              .withColumn("in_target", F.lit(True)))
    marked = (docs.select("doc_id", "text").join(F.broadcast(target), "doc_id", "left")
              .select("text", F.coalesce("in_target", F.lit(False)).alias("in_target")))
    counts = marked.mapInArrow(lambda batches: _count_ngrams(batches, buckets), "bucket long, raw long, target long")
    raw, wanted = np.ones(buckets), np.ones(buckets)
    for row in counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect():
        raw[row["bucket"]] += row["raw"]
        wanted[row["bucket"]] += row["target"]
    log_ratio = np.log(wanted / wanted.sum()) - np.log(raw / raw.sum()) if wanted.sum() > buckets else np.zeros(buckets)
    scored = docs.select("doc_id", "text").mapInArrow(lambda batches: _score(batches, log_ratio),
                                                      "doc_id long, log_weight double")
    uniform = (F.shiftrightunsigned(order, 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    drawn = stored(scored.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))), "resampling-draws")
    size = round(share * drawn.count())
    ranked = with_global_rank(drawn, [F.col("draw").desc(), F.col("doc_id")])
    return ranked.withColumn("kept", F.col("rank") <= size)
