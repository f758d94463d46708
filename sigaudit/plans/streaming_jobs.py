"""Runnable streaming jobs over tables in ``data_dir`` read as file streams.

Each job runs its stream with an ``availableNow`` trigger (everything present
is processed, then the query stops), writes to a Parquet sink under a fresh
folder of the session's checkpoint root, with its checkpoint beside it, and
returns the sink read back.  Running the same query again on the same
checkpoint processes nothing new and leaves the result unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigaudit.functions.timecols import ntz_literal
from sigaudit.plans import defaults as D
from sigaudit.plans.ingest_jobs import as_of_epoch_ms
from sigaudit.plans.warehouse_jobs import warehouse_on
from sigaudit.session import scratch_path
from sigaudit.sources.tables import stream_table
from sigaudit.streaming import arrivals, harvest, ingest


def run_available_now(query_writer, sink: str, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink)
    query.awaitTermination()


def dedupe_arrivals_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Accepted events of the arrivals streamed so far.

    The stream only adds new events to a table under ``root``; acceptance is decided
    over that table, so an event counts by its time however late it comes.  A later
    run with the same ``root`` reads only the files that are new.
    """
    root = root or scratch_path(spark, "arrivals")
    events = stream_table(spark, data_dir, "file_arrivals").select("path", "ts")
    run_available_now(events.writeStream.format("parquet").outputMode("append"), f"{root}/events", f"{root}/checkpoint")
    return arrivals.dedupe_arrivals(spark.read.schema(arrivals.OUTPUT_SCHEMA).parquet(f"{root}/events"))


def stream_harvest_trend_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Successful downloads per day and provider; a later run with the same ``root`` reads only new log files."""
    root = root or scratch_path(spark, "harvest")
    harvest.run_harvest_trend(stream_table(spark, data_dir, "crawl_log"), root)
    return harvest.current_trend(spark, root)


def stream_ingest_staging_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the staging listing into a warehouse on the tables of ``data_dir``; returns the facts streamed so far.

    The warehouse, the rejects and the stream's checkpoint live under ``root``.  A later run with the
    same ``root`` reads only the files that are new.
    """
    root = root or scratch_path(spark, "ingest")
    wh = warehouse_on(spark, data_dir, f"{root}/warehouse")
    listing = stream_table(spark, data_dir, "staged_files").unionByName(stream_table(spark, data_dir, "staged_pdfs"))
    ingest.run_staging_ingest(listing, wh, f"{root}/checkpoint", f"{root}/rejects", ntz_literal(D.AS_OF_WIB),
                              as_of_epoch_ms(), D.TENANT_NAME)
    return wh.added("fact_verifications")
