"""Streaming twin of the file-path load: staged files are loaded as they land.

Each micro-batch of the staging listing (from Spark's ``binaryFile`` source
on a real folder, or any stream with ``path``, ``modification_time``,
``length`` and ``content``) goes through the same batch loader.  Files that
cannot be loaded are written to a rejects table and the stream goes on.
The loader's ledger knows what is loaded, and each micro-batch's rejects replace the folder
``batch_id=<n>`` of the rejects table, so a micro-batch replayed after a
failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigaudit.operators import loaders
from sigaudit.sources.warehouse import Warehouse


def run_staging_ingest(listing_stream: DataFrame, wh: Warehouse, checkpoint: str, rejects_path: str,
                       as_of_wib: Column, as_of_ms: int, tenant_name: str) -> None:
    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint(eager=True)
        facts = loaders.load_signature_facts(batch, wh, as_of_wib, as_of_ms, tenant_name)
        # Only what gave no fact can have been rejected, so nothing else is parsed again.
        loaded = facts.select(F.col("arrival.source_id").alias("source_id"))
        rest = batch.withColumn("source_id", loaders.file_source_id()).join(loaded, "source_id", "left_anti").drop("source_id")
        loaders.file_rejects(rest).write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")

    query = (listing_stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
