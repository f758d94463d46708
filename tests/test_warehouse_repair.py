"""Rebuilding a warehouse from its inputs, repairing repeated loads, and validity at the time of signing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sigaudit.functions.timecols import ntz_literal
from sigaudit.operators import loaders, repair, verifier
from sigaudit.plans import ingest_jobs, warehouse_jobs
from sigaudit.sources.versions import newest_version
from sigaudit.sources.warehouse import Warehouse


def test_rebuild_counts_every_signature_and_survives_a_failed_run(spark, sf0001, scratch, monkeypatch):
    root = f"file://{scratch}/warehouse"
    daily = warehouse_jobs.rebuild_warehouse_report(spark, sf0001, root)
    facts = {r["source"]: r["n"] for r in daily.groupBy("source").agg(F.sum("facts").alias("n")).collect()}
    entries = ingest_jobs.verification_report_report(spark, sf0001).agg(F.sum("n_entries")).first()[0]
    assert facts["json"] + facts["pdf"] == entries
    accepted = ingest_jobs.read_gateway_requests_report(spark, sf0001).filter("status IS NOT NULL").count()
    assert facts["gateway"] == accepted
    version = newest_version(spark, root)
    listed = spark.read.parquet(f"{version}/rejected_files").count()
    assert listed == loaders.file_rejects(ingest_jobs.staged_listing(spark, sf0001)).count() > 0

    def broken(*_):
        raise OSError("made-up failure for the test")

    monkeypatch.setattr(loaders, "load_document_facts", broken)
    with pytest.raises(OSError):
        warehouse_jobs.rebuild_warehouse_report(spark, sf0001, root)
    assert newest_version(spark, root) == version


def test_audit_with_faults_stops_a_rebuild(spark):
    columns = "check string, table_name string, column_name string, n long"
    loaders.check_audit(spark.createDataFrame([("orphan", "fact_verifications", "signer_key", 0)], columns))
    for fault in (("orphan", "fact_verifications", "signer_key", 2), ("missing_table", "dim_date", None, None)):
        with pytest.raises(ValueError, match=fault[1]):
            loaders.check_audit(spark.createDataFrame([fault], columns))


def test_repaired_tables_lose_only_repeated_loads(spark, sf0001, scratch):
    root = f"file://{scratch}/repaired"
    report = warehouse_jobs.remove_reloaded_facts_report(spark, sf0001, root)
    given = spark.read.parquet(f"{sf0001}/fact_verifications.parquet")
    evidence = spark.read.parquet(f"{sf0001}/dim_integrity.parquet")
    wh = Warehouse(spark, root)
    kept = wh.added("fact_verifications")
    assert report.agg(F.sum("copies")).first()[0] == given.count() > kept.count() == report.count()
    assert kept.exceptAll(given.select(*kept.columns)).isEmpty()
    assert repair.first_loads(kept).filter("copies > 1").isEmpty()
    used = {r[0] for r in kept.select("integrity_key").collect()}
    dropped = {r[0] for r in given.select("integrity_key").collect()} - used
    assert {r[0] for r in wh.added("dim_integrity").select("integrity_key").collect()} == {
        r[0] for r in evidence.select("integrity_key").collect()} - dropped


def test_validity_is_judged_at_the_time_of_signing(spark):
    # Made-up envelopes; the first was signed on 2024-03-01 07:00:00 WIB.
    signed = 1709251200000

    def envelope(name, stamp, *ends):
        entries = ", ".join(f'{{"code": 200, "Validity": "{end}"}}' for end in ends)
        return (f"file:/staging/{name}", f'{{"code": 200, "success": true, {stamp} "data": [{entries}]}}'.encode())

    files = spark.createDataFrame([
        envelope("a.json", f'"timestamp": {signed},', "From x To 2024-03-01T06:59:59", "From x To 2024-03-01T07:00:00",
                 "From x To 2025-01-01T00:00:00", "no date"),
        envelope("b.json", "", "From x To 2025-01-01T00:00:00"),
        envelope("c.json", f'"timestamp": {signed},')], "path string, content binary")
    files = files.select("path", F.timestamp_seconds(F.lit(0)).alias("modification_time"), F.length("content").cast("long").alias("length"), "content")
    whitelist = spark.createDataFrame([("A CA", 1)], "psre_name string, is_active int")
    rows = verifier.validity_at_signing(files, whitelist, ntz_literal("2024-06-01 00:00:00")).collect()
    assert {(r["path"][-6:], r["pos"]): r["verdict"] for r in rows} == {
        ("a.json", 0): "EXPIRED_AT_SIGNING", ("a.json", 1): "EXPIRED_SINCE", ("a.json", 2): "VALID", ("a.json", 3): "UNKNOWN",
        ("b.json", 0): "UNKNOWN"}


def test_pdf_signatures_end_with_their_certificate(spark, sf0001):
    inventory = {(r["path"], r["sig_index"]): r["valid_until"] for r in ingest_jobs.certificate_inventory_report(spark, sf0001).collect()}
    rows = ingest_jobs.validity_at_signing_report(spark, sf0001).filter(F.lower("path").endswith(".pdf")).collect()
    assert {(r["path"], r["pos"]): r["valid_until"] for r in rows} == inventory
