"""Writing all dashboard reports of one date range in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigaudit.operators import forensics, reports
from sigaudit.plans import defaults as D
from sigaudit.session import checkpoint_root, scratch_path
from sigaudit.sources.tables import read_tables
from sigaudit.sources.versions import mark_complete, next_version


def refresh_dashboard_report(spark: SparkSession, data_dir: str, root: str | None = None, start: str | None = None,
                             end: str | None = None, as_of: str = D.AS_OF_WIB) -> DataFrame:
    """Write every dashboard report as a table, in a new version under ``root``, and return their main figures.

    The range goes from the first signing date to the date of ``as_of`` unless ``start`` or ``end``
    say otherwise; both ends count.  Customers at risk of leaving are judged over all history.
    The result has one row per report and item with its count in ``value``.
    """
    checkpoint_root(spark)
    version = next_version(spark, root or scratch_path(spark, "dashboard"))
    fact, integrity, issuer, corporate = read_tables(spark, data_dir, "fact_verifications", "dim_integrity", "dim_issuer", "dim_corporate")
    end = end or as_of[:10]
    start = start or reports.data_coverage(fact).first()["first_date"] or end

    def written(name: str, report: DataFrame) -> DataFrame:
        report.write.parquet(f"{version}/{name}")
        return spark.read.schema(report.schema).parquet(f"{version}/{name}")

    written("top_issuers", reports.top_issuers(fact, issuer, start, end, D.TOP_ISSUERS_K))
    kpis = written("trust_kpis", reports.trust_kpis(fact, start, end))
    statuses = written("status_breakdown", reports.status_breakdown(fact, integrity, start, end))
    bias = written("issuer_bias", reports.issuer_bias(fact, issuer, start, end))
    loyalty = written("loyalty_segments", reports.loyalty_segments(fact, corporate, start, end, D.LOYALTY_MIN_ACTIVITY))
    churn = written("churn_risk", reports.churn_risk(fact, corporate, as_of, D.CHURN_DAYS))
    log = written("forensic_log", forensics.forensic_log(forensics.verification_detail(fact, integrity, issuer, corporate, start, end)))
    mark_complete(spark, version)

    def figures(report: str, rows: DataFrame, item: str | Column, value: str | Column) -> DataFrame:
        item, value = (F.col(c) if isinstance(c, str) else c for c in (item, value))
        return rows.select(F.lit(report).alias("report"), item.alias("item"), value.cast("bigint").alias("value"))

    totals = kpis.unpivot([], ["total", "trusted", "untrusted"], "item", "value")
    return reduce(DataFrame.unionByName, [
        figures("trust_kpis", totals, "item", "value"),
        figures("status_breakdown", statuses, "status_type", "n"),
        figures("issuer_bias", bias, "common_name", "total"),
        figures("loyalty_segments", loyalty, "organization", "activity"),
        figures("churn_alert", churn.agg(F.count(F.lit(1)).alias("at_risk")), F.lit("at_risk"), "at_risk"),
        figures("forensic_log", log.groupBy("urgency").agg(F.count(F.lit(1)).alias("n")), "urgency", "n"),
    ])
