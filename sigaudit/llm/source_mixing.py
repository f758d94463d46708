"""Mixing sources to target weights by weighted fair queueing.

The documents of each source wait in a shuffled queue.  A document's virtual
finish time is the number of words its source has sent by its end, divided by
the source's target.  Serving documents in that order keeps all sources at the
same share of their targets at every moment, and the whole budget is spent
exactly when the virtual clock reaches 1; there the mix ends, cutting the one
document that each source is then sending.  A source whose target exceeds its
size starts its queue again, so its documents repeat.

Running totals of a queue are taken in two steps, so that no task holds a whole
source: sums over cells of the shuffle hash, then a window inside each cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigaudit.llm.storage import stored

#: Weights of the sources in name order, repeating.
WEIGHTS = (1, 2, 3)
#: How often the mix may take a whole source.
MAX_PASSES = 3
#: A queue is cut into this many cells by the leading bits of the shuffle hash.
CELL_BITS = 12

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES,
                   share: float = 1.0) -> DataFrame:
    """Target words of each source, from one row (``source``, ``source_size``) a source.

    The budget is ``share`` of all words.  It is split by weight; no target exceeds
    ``max_passes`` times the source's size, and what a full source leaves is shared
    by the others.  With sources in order of capacity per unit of weight, the full
    ones come first, so running sums over this small table give the common level
    that the others are filled to.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fullest_first = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    from_here = fullest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weighed = (sizes
               .withColumn("weight", F.get(F.lit(list(weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
               .withColumn("most", F.col("source_size") * max_passes)
               .withColumn("room", F.col("most") / F.col("weight")))
    levels = weighed.withColumn(
        "level", (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0)))
        / F.sum("weight").over(from_here))
    common = F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything)
    return levels.select("source", "source_size",
                         F.least(F.col("most").cast("double"), F.coalesce(common, F.col("room")) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES,
                share: float = 1.0, seed: int = 17) -> DataFrame:
    """One row per document, in the order of the mix, with the words that the mix takes from it.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of its
    source), ``finish`` (virtual finish time on the first pass; null where nothing is
    wanted) and ``taken``, repeats counted.  Documents without words, null texts among
    them, have size 0 and are never taken.  Documents without a source form a source of
    their own.  Repeated rows wait in the queue like any others.  The order depends on
    ``doc_id``, ``size`` and ``seed`` alone, so a rerun gives the same mix.
    """
    ticket = F.xxhash64("doc_id", F.lit(seed))
    queue = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), ticket.alias("ticket"))
                   .withColumn("cell", F.shiftrightunsigned("ticket", 64 - CELL_BITS)), "mix-queue")
    cells = queue.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(queue.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_passes, share)
    offsets = (cells.withColumn("sent_before", F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)))
               .alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
               .select(F.col("c.source").alias("cell_source"), F.col("cell").alias("cell_number"),
                       "sent_before", "source_size", "target"))
    in_cell = (Window.partitionBy("source", "cell").orderBy("ticket", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sent = (queue.withColumn("sent_in_cell", F.sum("size").over(in_cell))
            .join(offsets, F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("cell") == F.col("cell_number"))))
    end = F.col("sent_before") + F.col("sent_in_cell")
    wanted = F.floor(F.col("target") + 0.5)
    passes = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(F.lit(0))
    last_pass = wanted - passes * F.col("source_size")
    cut = F.greatest(F.lit(0), F.least(F.col("size"), last_pass - (end - F.col("size"))))
    mixed = sent.select("doc_id", "source", "size", "source_size", "target",
                        F.when(F.col("target") > 0, end / F.col("target")).alias("finish"),
                        (passes * F.col("size") + cut).cast("long").alias("taken"))
    return stored(mixed, "mix-schedule").orderBy("finish", "doc_id")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with the columns of ``docs``: each as often as the mix takes it.

    Documents stay whole: the one that the end of the mix cuts is kept when at least
    half of it is taken.  A document without words is neither wanted nor in the way of
    any target; it is left out.
    """
    copies = (mix_sources(docs, **options).filter(F.col("taken") > 0)
              .select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
              .filter(F.col("copies") > 0).dropDuplicates(["doc_id"]))
    taken = docs.alias("docs").join(copies.alias("mix"), F.col("docs.doc_id") == F.col("mix.doc_id"))
    return taken.select("docs.*", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))).alias("_copy")).select(docs.columns)
