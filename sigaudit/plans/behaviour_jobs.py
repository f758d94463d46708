"""Runnable behaviour-risk jobs over the event log in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigaudit.operators import behaviour
from sigaudit.session import checkpoint_root
from sigaudit.sources.tables import read_table


def _criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.behaviour_risk(behaviour.activity_from_events(read_table(spark, data_dir, "events")))


def _criteria_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The criteria written once to the checkpoint folder.

    The weighted product needs the batch maximum before any row can be
    scored, so its jobs read the criteria twice; reading a narrow stored
    table twice is far cheaper than running the trailing windows twice.
    """
    checkpoint_root(spark)
    return _criteria(spark, data_dir).checkpoint(eager=True)


def behaviour_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, time-of-day and location-change criteria per event."""
    return _criteria(spark, data_dir)


def saw_scores_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.saw_scores(_criteria(spark, data_dir)).select("event_id", "saw")


def wp_scores_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.wp_scores(_criteria_once(spark, data_dir)).select("event_id", "wp")


def compare_risk_methods_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.compare_risk_methods(_criteria_once(spark, data_dir)).select(
        "event_id", "saw", "wp", "saw_label", "wp_label")
