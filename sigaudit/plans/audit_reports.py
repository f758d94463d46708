"""Runnable warehouse reports over a folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the warehouse tables from
``data_dir`` and returns the report as a DataFrame, using the default period
and thresholds of :mod:`sigaudit.plans.defaults`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigaudit.operators import forensics, reports
from sigaudit.plans import defaults as D
from sigaudit.session import checkpoint_root
from sigaudit.sources.tables import read_table


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, integrity, issuer, corporate = (read_table(spark, data_dir, n) for n in (
        "fact_verifications", "dim_integrity", "dim_issuer", "dim_corporate"))
    return forensics.verification_detail(fact, integrity, issuer, corporate, D.REPORT_START, D.REPORT_END)


def _stored_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail rows, joined once and stored: the weighted product reads them for its maximum before any row is scored."""
    checkpoint_root(spark)
    return _detail(spark, data_dir).checkpoint(eager=True)


# ---- the scored audit log and its parts -------------------------------------------------------

def slice_by_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts signed in the default period."""
    fact = read_table(spark, data_dir, "fact_verifications")
    return forensics.slice_by_date(fact, D.REPORT_START, D.REPORT_END).select(
        "verification_id", "doc_id", "signing_time", "is_trusted")


def verification_detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detail(spark, data_dir).drop("arrival")


def document_risk_saw_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return forensics.document_risk_saw(_detail(spark, data_dir)).select("verification_id", "risk_saw")


def document_risk_wp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return forensics.document_risk_wp(_stored_detail(spark, data_dir)).select("verification_id", "raw_wp", "risk_wp")


def document_risk_hybrid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = forensics.score_detail(_stored_detail(spark, data_dir))
    return scored.select("verification_id", "final_risk", "urgency")


def anomaly_labels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return forensics.anomaly_labels(_detail(spark, data_dir)).select("verification_id", "anomaly")


def forensic_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: the whole scored audit log of the period, newest load first."""
    return forensics.forensic_log(_detail(spark, data_dir))


def drill_down_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untrusted rows whose document ID or issuer mentions a CA, ignoring case."""
    scored = forensics.score_detail(_stored_detail(spark, data_dir))
    rows = forensics.drill_down(scored, issuer=None, status="untrusted", search="ca")
    return rows.select("verification_id", "final_risk", "status", "issuer")


def expiring_soon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with few validity days left (all rows when none has)."""
    scored = forensics.score_detail(_stored_detail(spark, data_dir))
    return forensics.expiring_soon(scored, D.EXPIRING_DAYS).select("verification_id", "validity_days", "final_risk")


def paginate_forensic_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    page = forensics.forensic_page(_detail(spark, data_dir), D.PAGE, D.PAGE_SIZE)
    return page.select("verification_id", "rank", "page_number", "page_count")


def issuer_risk_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.issuer_risk_summary(forensics.score_detail(_stored_detail(spark, data_dir)))


def organization_risk_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.organization_risk_summary(forensics.score_detail(_stored_detail(spark, data_dir)))


# ---- KPI and dimension reports -----------------------------------------------------------------

def trust_kpis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trust_kpis(read_table(spark, data_dir, "fact_verifications"), D.REPORT_START, D.REPORT_END)


def untrusted_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.untrusted_alert(read_table(spark, data_dir, "fact_verifications"),
                                   D.REPORT_START, D.REPORT_END, D.ALERT_THRESHOLD)


def data_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.data_coverage(read_table(spark, data_dir, "fact_verifications"))


def status_breakdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_breakdown(read_table(spark, data_dir, "fact_verifications"),
                                    read_table(spark, data_dir, "dim_integrity"), D.REPORT_START, D.REPORT_END)


def issuer_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.issuer_bias(read_table(spark, data_dir, "fact_verifications"),
                               read_table(spark, data_dir, "dim_issuer"), D.REPORT_START, D.REPORT_END)


def issuer_bias_long_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.issuer_bias_long(issuer_bias_report(spark, data_dir))


def loyalty_segments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loyalty_segments(read_table(spark, data_dir, "fact_verifications"),
                                    read_table(spark, data_dir, "dim_corporate"),
                                    D.REPORT_START, D.REPORT_END, D.LOYALTY_MIN_ACTIVITY)


def churn_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_risk(read_table(spark, data_dir, "fact_verifications"),
                              read_table(spark, data_dir, "dim_corporate"), D.AS_OF_WIB, D.CHURN_DAYS)


def churn_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_alert(read_table(spark, data_dir, "fact_verifications"),
                               read_table(spark, data_dir, "dim_corporate"), D.AS_OF_WIB)


def audit_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.audit_summary(read_table(spark, data_dir, "fact_verifications"))


def top_issuers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_issuers(read_table(spark, data_dir, "fact_verifications"),
                               read_table(spark, data_dir, "dim_issuer"),
                               D.REPORT_START, D.REPORT_END, D.TOP_ISSUERS_K)


def issuer_preview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.issuer_preview(read_table(spark, data_dir, "dim_issuer"), D.PREVIEW_N)
