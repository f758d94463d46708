"""Distributed row numbering over a total order.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`with_global_rank` instead sorts with a range-partitioned shuffle, reads
each row's position inside its sorted partition from
``monotonically_increasing_id`` (partition index in the high bits, position in
the low 33 bits), and adds the number of rows in all earlier partitions.  The
per-partition counts are one small row per partition, so the extra work is a
tiny aggregate and a broadcast join.

The sorted, tagged rows are checkpointed to the session's checkpoint folder
before they are counted: the counts and the numbered rows must see the same
partitions, and a recomputed shuffle may deliver rows in another order (and
adaptive execution may coalesce partitions differently).  The checkpoint also
cuts the lineage, so a lost executor does not force the sort to rerun.

The order must be total (end it with a unique key) so that ties never make
the numbering depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigaudit.session import checkpoint_root

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def with_global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Append ``rank_col`` (1, 2, ... as BIGINT) following ``order``."""
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _LOW_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_MASK))).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is cheap and keeps the order.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_part", "left").withColumn(
        rank_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + F.lit(1)).cast("bigint"))
    # The broadcast join keeps the streamed side's partition order, so the
    # result stays sorted by rank without another shuffle.
    return ranked.drop("_mid", "_part", "_local", "_offset")


def with_small_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                    dtype: str = "int") -> DataFrame:
    """Rank a result known to be small (a top-k or a handful of groups)."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast(dtype))
