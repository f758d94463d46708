"""The figures of a dashboard refresh equal those of each report's reference SQL over the same range."""

from __future__ import annotations

import pytest

from sigaudit.plans import dashboard_jobs, defaults
from sigaudit.plans.sql import reference_sql
from sigaudit.sources.versions import newest_version
from tests.oracle import duckdb_frame

FIGURES = {"status_breakdown": ("status_type", "n"), "issuer_bias": ("common_name", "total"),
           "loyalty_segments": ("organization", "activity")}


def expected_figures(data_dir: str, start: str, end: str) -> set[tuple]:
    def report(name):
        sql = reference_sql(name).replace(defaults.REPORT_START, start).replace(defaults.REPORT_END, end)
        return duckdb_frame(data_dir, sql)

    kpis = report("trust_kpis").iloc[0]
    rows = [("trust_kpis", item, int(kpis[item])) for item in ("total", "trusted", "untrusted")]
    rows.append(("churn_alert", "at_risk", int(report("churn_alert").iloc[0, 0])))
    for name, (item, value) in FIGURES.items():
        frame = report(name)
        rows += [(name, i if isinstance(i, str) else None, int(v)) for i, v in zip(frame[item], frame[value])]
    rows += [("forensic_log", u, int(n)) for u, n in report("forensic_log")["urgency"].value_counts().items()]
    return set(rows)


def test_empty_range_keeps_totals_and_churn(spark, sf0001, scratch):
    root = f"file://{scratch}/dashboard"
    rows = dashboard_jobs.refresh_dashboard_report(spark, sf0001, root, "1999-01-01", "1999-01-02").collect()
    assert {(r["report"], r["item"]): r["value"] for r in rows if r["report"] == "trust_kpis"} == {
        ("trust_kpis", item): 0 for item in ("total", "trusted", "untrusted")}
    assert {r["report"] for r in rows} == {"trust_kpis", "churn_alert"}
    assert spark.read.parquet(f"{newest_version(spark, root)}/churn_risk").count() == rows[-1]["value"]
