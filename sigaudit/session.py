"""Spark session defaults and the shared working folder.

Jobs never pick a machine-local folder on a cluster: anything they write for
lineage cuts, stream checkpoints or scratch tables goes under the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session (a laptop or a
test) may leave it unset; it then gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast
# conversion, partition coalescing, skew-join splitting), a fixed session
# time zone so that no expression depends on the host clock's zone, and
# RocksDB for keyed stream state, which keeps large per-key state off the JVM
# heap and commits it incrementally.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "sigaudit", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set, a local session gets a private folder, registered so
    that later calls reuse it; on a cluster, whose machines could not share
    such a folder, this is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="sigaudit-ckpt-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the checkpoint root for one run's output."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table under the checkpoint root: computed once, however often and by whatever columns it is read."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
