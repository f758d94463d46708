"""Runnable crawl-analytics jobs over the tables in ``data_dir``.

The crawl log table holds the log lines as read from the crawler's CSV
(all text).  Jobs that write (appending to a log, refreshing the cleaned
table) write under a fresh folder in the session's checkpoint root and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigaudit.operators import crawl
from sigaudit.plans import defaults as D
from sigaudit.session import scratch_path
from sigaudit.sources import crawl_log as log_io
from sigaudit.sources.tables import read_table
from sigaudit.functions.timecols import instant_literal, ntz_literal


def _as_of_epoch_seconds() -> int:
    moment = dt.datetime.fromisoformat(D.AS_OF_UTC).replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp())


def _raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_log")


def _report_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.read_crawl_log(_raw_log(spark, data_dir), distinct=True)


def read_crawl_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated crawl log with typed timestamps."""
    return _report_log(spark, data_dir)


def clean_crawl_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    every_line = crawl.read_crawl_log(_raw_log(spark, data_dir), distinct=False)
    return crawl.clean_crawl_log(every_line, ntz_literal(D.AS_OF_WIB))


def daily_harvest_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.daily_harvest_trend(_report_log(spark, data_dir))


def distinct_files_per_provider_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.distinct_files_per_provider(_report_log(spark, data_dir))


def approx_distinct_files_per_provider_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.approx_distinct_files_per_provider(_report_log(spark, data_dir))


def recent_crawl_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.recent_crawl_activity(_report_log(spark, data_dir))


def reconcile_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered = crawl.log_line_numbers(_raw_log(spark, data_dir))
    return crawl.reconcile_files(numbered, read_table(spark, data_dir, "staging_manifest"))


def reconciliation_verdict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.reconciliation_verdict(reconcile_files_report(spark, data_dir))


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.classify_fetches(read_table(spark, data_dir, "fetch_responses"),
                                  read_table(spark, data_dir, "staging_manifest"), _as_of_epoch_seconds())


def classify_fetches_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _outcomes(spark, data_dir).select("seq", "psre_name", "url", "status", "file_name")


def name_assets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.name_assets(read_table(spark, data_dir, "fetch_responses"), _as_of_epoch_seconds())


def harvest_asset_links_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.harvest_asset_links(read_table(spark, data_dir, "stored_pages"))


def read_crawl_targets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.read_crawl_targets(read_table(spark, data_dir, "stored_pages"))


def append_crawl_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every classified fetch to a new log and read the log back."""
    path = scratch_path(spark, "crawl-log")
    log_io.append_crawl_log(crawl.outcomes_as_log_lines(_outcomes(spark, data_dir)), path)
    return log_io.read_crawl_log_text(spark, path)


def refresh_crawl_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new cleaned table from the crawl log and read it back."""
    path = scratch_path(spark, "crawl-clean")
    return log_io.refresh_crawl_table(clean_crawl_log_report(spark, data_dir), path)


def retention_plan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    manifest = read_table(spark, data_dir, "staging_manifest")
    return crawl.retention_plan(manifest, instant_literal(D.AS_OF_UTC), D.RETENTION_SECONDS)


def provider_asset_gaps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every asset that providers publish on their pages, and whether a copy is held."""
    return crawl.provider_asset_gaps(read_table(spark, data_dir, "stored_pages"),
                                     read_table(spark, data_dir, "staging_manifest"), _as_of_epoch_seconds())


def published_periods_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each asset appeared on a provider's page and when it was withdrawn."""
    return crawl.published_periods(read_table(spark, data_dir, "stored_pages"))


def crawl_cycle_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One crawl cycle: log the new fetches, refresh the cleaned table, report each provider's days.

    The stored log is read in place; new lines are appended to the log under ``root``, where the
    cleaned table stands too.  A cycle that runs again over the same fetches logs them again, as exact
    duplicates, which the report counts once.
    """
    root = root or scratch_path(spark, "crawl-cycle")
    log_io.append_crawl_log(crawl.outcomes_as_log_lines(_outcomes(spark, data_dir)), f"{root}/log")
    whole = _raw_log(spark, data_dir).select(*crawl.LOG_COLUMNS).unionByName(
        log_io.read_crawl_log_text(spark, f"{root}/log"))
    every_line = crawl.read_crawl_log(whole, distinct=False)
    log_io.refresh_crawl_table(crawl.clean_crawl_log(every_line, ntz_literal(D.AS_OF_WIB)), f"{root}/clean")
    return crawl.provider_days(crawl.read_crawl_log(whole), read_table(spark, data_dir, "staging_manifest"))
