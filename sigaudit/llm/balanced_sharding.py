"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Equal texts form a group that stays in one shard.  A partial partition is a list
of loads, one for each shard.  Differencing takes the two partial partitions with
the largest spread between their loads, lays one over the other in opposite order,
so that heavy meets light, and puts the sum back, until one is left.

Each task does this for the groups that hash to it, which leaves one list of loads
a task.  These few lists are differenced in the same way on the driver, and the
order in which they were laid together says which shard each load goes to.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigaudit.functions.ranking import with_global_rank
from sigaudit.llm.storage import stored

SHARDS = 24
#: Bytes that a document takes in a shard besides its text.
ROW_OVERHEAD = 8


def difference(partitions: list[list[int]], shards: int) -> np.ndarray:
    """The shard of each load of each partial partition, after combining them all.

    A partial partition is a list of at most ``shards`` loads; missing ones are zero.
    Row ``i`` of the result gives the shards of the loads of ``partitions[i]``.
    """
    count = len(partitions)
    order = np.zeros((max(2 * count - 1, 0), shards), dtype=np.int16)
    below: list[tuple[int, int]] = []
    heap = []
    for i, loads in enumerate(partitions):
        loads = [*loads, *[0] * (shards - len(loads))]
        ranked = sorted(range(shards), key=loads.__getitem__, reverse=True)
        order[i] = ranked
        heap.append((loads[ranked[-1]] - loads[ranked[0]], i, [loads[j] for j in ranked]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, heavy = heapq.heappop(heap)
        _, j, light = heapq.heappop(heap)
        loads = [a + b for a, b in zip(heavy, reversed(light), strict=True)]
        ranked = sorted(range(shards), key=loads.__getitem__, reverse=True)
        node = count + len(below)
        order[node] = ranked
        below.append((i, j))
        least = loads[ranked[-1]]
        heapq.heappush(heap, (least - loads[ranked[0]], node, [loads[k] - least for k in ranked]))
    # From the last sum down: where its ranks went, its two parts' ranks went too.
    shard = np.zeros_like(order)
    if count:
        shard[-1, order[-1]] = np.arange(shards)
    for node in range(len(order) - 1, count - 1, -1):
        i, j = below[node - count]
        shard[i, order[i]] = shard[node]
        shard[j, order[j]] = shard[node, ::-1]
    return shard[:count]


def _lanes_of_task(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Differences all groups of one task: each gets a lane, one of the task's ``shards`` loads."""
    parts = [batch for batch in batches if batch.num_rows]
    if not parts:
        return
    groups = pa.Table.from_batches(parts).sort_by([("group_bytes", "descending"), ("digest", "ascending")])
    lanes = difference([[size] for size in groups["group_bytes"].to_pylist()], shards)[:, 0]
    task = np.full(len(lanes), TaskContext.get().partitionId(), dtype=np.int32)
    yield from (groups.append_column("task", pa.array(task)).append_column("lane", pa.array(lanes.astype(np.int32)))
                .combine_chunks().to_batches())


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document with its shard and its place there.

    Columns: ``doc_id``, ``size`` (text bytes and a fixed overhead), ``text_crc32``,
    ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard, by
    ``doc_id``).  Documents with equal texts share a shard; null counts as empty.  A
    group larger than an even share sets the largest shard's size; the others are then
    even among themselves.  Repeated rows each get a slot.  An empty table gives an
    empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = stored(docs.select("doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"),
                               F.unhex(F.sha2(text, 256)).alias("digest")), "shard-sizes")
    groups = sized.groupBy("digest").agg(F.sum("size").alias("group_bytes"))
    lanes = stored(groups.mapInArrow(lambda batches: _lanes_of_task(batches, shards),
                                     "digest binary, group_bytes long, task int, lane int"), "shard-lanes")
    # One list of loads a task: a few numbers for each, however many documents there are.
    loads: dict[int, list[int]] = {}
    for row in lanes.groupBy("task", "lane").agg(F.sum("group_bytes").alias("load")).collect():
        loads.setdefault(row["task"], [0] * shards)[row["lane"]] = row["load"]
    tasks = sorted(loads)
    placed = difference([loads[task] for task in tasks], shards)
    shard_of = [(task, lane, int(placed[i, lane])) for i, task in enumerate(tasks) for lane in range(shards)]
    mapping = docs.sparkSession.createDataFrame(shard_of, "task int, lane int, shard int")
    by_text = lanes.join(F.broadcast(mapping), ["task", "lane"]).select("digest", "shard")
    assigned = stored(sized.join(by_text, "digest").select("doc_id", "size", "text_crc32", "shard"), "shard-rows")
    ranked = with_global_rank(assigned, [F.col(c) for c in ("shard", "doc_id", "size", "text_crc32")])
    rows, first = dict(assigned.groupBy("shard").count().collect()), []
    for shard in range(shards):
        first.append(first[-1] + rows.get(shard - 1, 0) if shard else 0)
    return ranked.select("doc_id", "size", "text_crc32", "shard",
                         (F.col("rank") - 1 - F.get(F.lit(first), "shard")).cast("long").alias("slot"))
