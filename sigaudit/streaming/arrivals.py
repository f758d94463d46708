"""Cooldown of file-creation events: a stateful stream keyed by path, or a
sorted scan of a table of events.

A watcher often sees one file created several times within seconds.  An
event is accepted when it comes at least ``cooldown`` after the last
*accepted* event of the same path; a dropped event does not extend the wait,
and equal (path, time) events count once.  That rule depends on every
earlier event of the path, which a sliding window cannot express, so each
path keeps a small state: the last accepted time and the events not yet
final.

Events become final once the watermark passes them, so out-of-order events
inside the allowed lateness are still decided in time order.  Each group
sets an event-time timeout at its earliest pending event; when the watermark
passes it, the group is woken even without new data.  A path's state is
dropped once the watermark is a full cooldown past its last accepted event
and nothing is pending: any later event is accepted anyway.

Over a table every event is final, and the same rule is a scan in time order
(see :func:`dedupe_arrivals`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

COOLDOWN_SECONDS = 3
RUN_SLICE_SECONDS = 3600  # time slice used to find where runs of events begin

OUTPUT_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("ts", T.TimestampType())])
# Times travel through Python as UTC microseconds, so no step depends on the session time zone.
SCAN_SCHEMA = "path string, us long"
STATE_SCHEMA = T.StructType([
    T.StructField("last_accepted_us", T.LongType()),
    T.StructField("pending_us", T.ArrayType(T.LongType())),
])


def _cooldown_step(cooldown_us: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        path = key[0]
        last, pending = None, []
        if state.exists:
            last, stored = state.get
            pending = list(stored or [])
        for pdf in batches:
            pending.extend(pdf["us"].tolist())
        watermark_ms = state.getCurrentWatermarkMs()
        watermark_us = watermark_ms * 1000
        distinct = sorted(set(pending))
        split = next((i for i, t in enumerate(distinct) if t > watermark_us), len(distinct))
        ready, later = distinct[:split], distinct[split:]
        accepted = []
        for t in ready:
            if last is None or t - last >= cooldown_us:
                accepted.append(t)
                last = t
        if later:
            state.update((last, later))
            state.setTimeoutTimestamp(max(later[0] // 1000 - 1, watermark_ms + 1))
        elif last is not None and watermark_us < last + cooldown_us:
            state.update((last, []))
            state.setTimeoutTimestamp((last + cooldown_us) // 1000 + 1)
        else:
            state.remove()
        if accepted:
            yield pd.DataFrame({"path": [path] * len(accepted), "us": accepted})
    return step


def _sorted_scan(cooldown_us: int):
    """Walk rows sorted by (path, ts), keeping the last accepted time of the
    current path; a repeated time is less than a cooldown after itself, so it
    drops out without a separate deduplication."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, last = None, None
        for pdf in batches:
            kept_paths, kept = [], []
            for p, t in zip(pdf["path"].tolist(), pdf["us"].tolist()):
                if p != path:
                    path, last = p, None
                if last is None or t - last >= cooldown_us:
                    kept_paths.append(p)
                    kept.append(t)
                    last = t
            yield pd.DataFrame({"path": kept_paths, "us": np.array(kept, dtype="int64")})
    return scan


def _run_slices(rows: DataFrame, cooldown_us: int, slice_us: int) -> DataFrame:
    """Tag each event with the slice in which its run of events began.

    A run is a maximal sequence of one path's events with gaps under the
    cooldown; the first event of a run is always accepted, so runs can be
    scanned independently.  The previous event of each event is found inside
    its time slice (a window over one path and one slice) or, for the first
    event of a slice, as the last event of the slice before; a gap of a whole
    slice is longer than the cooldown.  The start of the run comes from the
    same window, or from the latest start in an earlier slice, taken from a
    per-slice summary (one row per path and slice).  No window spans a
    path's whole history, so a path with a large share of the events is
    spread over many tasks.
    """
    timed = rows.withColumn("_t", F.unix_micros("ts")).withColumn("_slice", F.floor(F.col("_t") / F.lit(slice_us)))
    in_slice = Window.partitionBy("path", "_slice").orderBy("_t")
    last_of_slice = (timed.groupBy("path", "_slice").agg(F.max("_t").alias("_before"))
                     .withColumn("_slice", F.col("_slice") + 1))
    prev = F.coalesce(F.lag("_t").over(in_slice), F.col("_before"))
    started = timed.join(last_of_slice, ["path", "_slice"], "left").withColumn(
        "_start", prev.isNull() | (F.col("_t") - prev >= F.lit(cooldown_us))).drop("_before")
    so_far = in_slice.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    start_time = F.when(F.col("_start"), F.col("_t"))
    local = started.withColumn("_run", F.max(start_time).over(so_far))
    summary = started.groupBy("path", "_slice").agg(F.max(start_time).alias("_last_start"))
    earlier = Window.partitionBy("path").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("path", "_slice", F.max("_last_start").over(earlier).alias("_carry"))
    run = F.coalesce(F.col("_run"), F.col("_carry"))
    return local.join(carry, ["path", "_slice"], "left").select(
        "path", F.col("_t").alias("us"), F.floor(run / F.lit(slice_us)).alias("_run_slice"))


def dedupe_arrivals(events: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS,
                    allowed_lateness: str = "1 hour") -> DataFrame:
    """Accepted creation events (``path``, ``ts``) of a stream or a table.

    ``events`` has ``path`` and ``ts`` (``TIMESTAMP``).  On a streaming
    DataFrame the result is a stream in append mode, with per-path state.  On
    a table, all events are final: each is tagged with the slice where its run
    began (:func:`_run_slices`), shuffled by path and that slice, sorted by
    path and time within each partition, and scanned in order in Arrow
    batches.  Every partition begins each path's events at a run start, so
    the scan needs no state from other partitions, and no path's events are
    ever gathered in memory at once.
    """
    cooldown_us = cooldown_seconds * 1_000_000
    rows = events.select("path", "ts").filter(F.col("path").isNotNull() & F.col("ts").isNotNull())
    if not events.isStreaming:
        runs = _run_slices(rows, cooldown_us, RUN_SLICE_SECONDS * 1_000_000)
        ordered = runs.repartition("path", "_run_slice").sortWithinPartitions("path", "us").drop("_run_slice")
        accepted = ordered.mapInPandas(_sorted_scan(cooldown_us), SCAN_SCHEMA)
    else:
        late = rows.withWatermark("ts", allowed_lateness).withColumn("us", F.unix_micros("ts"))
        accepted = late.groupBy("path").applyInPandasWithState(
            _cooldown_step(cooldown_us), SCAN_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    return accepted.select("path", F.timestamp_micros("us").alias("ts"))
