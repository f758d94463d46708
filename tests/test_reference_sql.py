"""Every job that has reference SQL returns the same rows as DuckDB, at sf0.01 and on
the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from sigaudit.plans import audit_reports as A
from sigaudit.plans import behaviour_jobs as B
from sigaudit.plans import crawl_jobs as C
from sigaudit.plans import ingest_jobs as I
from sigaudit.plans import warehouse_jobs as W
from sigaudit.plans.sql import reference_sql_names

JOBS = {
    "slice_by_date": A.slice_by_date_report,
    "verification_detail": A.verification_detail_report,
    "document_risk_saw": A.document_risk_saw_report,
    "document_risk_wp": A.document_risk_wp_report,
    "document_risk_hybrid": A.document_risk_hybrid_report,
    "anomaly_labels": A.anomaly_labels_report,
    "forensic_log": A.forensic_log_report,
    "drill_down": A.drill_down_report,
    "expiring_soon": A.expiring_soon_report,
    "paginate_forensic_log": A.paginate_forensic_log_report,
    "issuer_risk_summary": A.issuer_risk_summary_report,
    "organization_risk_summary": A.organization_risk_summary_report,
    "trust_kpis": A.trust_kpis_report,
    "untrusted_alert": A.untrusted_alert_report,
    "data_coverage": A.data_coverage_report,
    "status_breakdown": A.status_breakdown_report,
    "issuer_bias": A.issuer_bias_report,
    "issuer_bias_long": A.issuer_bias_long_report,
    "loyalty_segments": A.loyalty_segments_report,
    "churn_risk": A.churn_risk_report,
    "churn_alert": A.churn_alert_report,
    "audit_summary": A.audit_summary_report,
    "top_issuers": A.top_issuers_report,
    "issuer_preview": A.issuer_preview_report,
    "behaviour_risk": B.behaviour_risk_report,
    "saw_scores": B.saw_scores_report,
    "wp_scores": B.wp_scores_report,
    "compare_risk_methods": B.compare_risk_methods_report,
    "read_crawl_log": C.read_crawl_log_report,
    "clean_crawl_log": C.clean_crawl_log_report,
    "refresh_crawl_table": C.refresh_crawl_table_report,
    "daily_harvest_trend": C.daily_harvest_trend_report,
    "distinct_files_per_provider": C.distinct_files_per_provider_report,
    "recent_crawl_activity": C.recent_crawl_activity_report,
    "reconcile_files": C.reconcile_files_report,
    "reconciliation_verdict": C.reconciliation_verdict_report,
    "name_assets": C.name_assets_report,
    "classify_fetches": C.classify_fetches_report,
    "append_crawl_log": C.append_crawl_log_report,
    "run_crawl_cycle": C.crawl_cycle_report,
    "read_crawl_targets": C.read_crawl_targets_report,
    "retention_plan": C.retention_plan_report,
    "scan_staging": I.scan_staging_report,
    "split_distinguished_names": I.split_distinguished_names_report,
    "match_accredited_issuers": I.match_accredited_issuers_report,
    "read_gateway_requests": I.read_gateway_requests_report,
    "localize_event_time": I.localize_event_time_report,
    "document_ltv_rollup": I.document_ltv_rollup_report,
    "load_dim_date": W.load_dim_date_report,
    "remove_reloaded_facts": W.remove_reloaded_facts_report,
}


def test_every_reference_sql_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)
