"""Warehouse loads: idempotent, no orphans, first arrival wins."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from sigaudit.functions.timecols import ntz_literal
from sigaudit.operators import loaders
from sigaudit.sources.tables import read_table
from sigaudit.sources.warehouse import STAR_TABLES, Warehouse, open_warehouse
from tests.test_pdf_corpus import make_blob, make_pdf

AS_OF, AS_OF_MS = "2024-07-01 00:00:00", 1719792000000


def staged(spark, files, day=1):
    """A made-up staging listing from (name, content)."""
    rows = [(f"file:/staging/{name}", dt.datetime(2024, 3, day), len(content), bytearray(content)) for name, content in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def envelope(*signers):
    data = [{"code": 200, "Signer": name, "Issuer": "CN=Arka CA"} for name in signers]
    return json.dumps({"code": 200, "success": True, "timestamp": 1709280000000, "data": data}).encode()


def load(files, wh):
    return loaders.load_signature_facts(files, wh, ntz_literal(AS_OF), AS_OF_MS, "Tenant")


def signed_pdf():
    good = make_blob([("CN", "Ani"), ("O", "PT Contoh")], [("CN", "Arka CA")], 7, "240101000000Z", "300101000000Z")
    expired = make_blob([("CN", "Budi")], [("CN", "Arka CA")], 8, "200101000000Z", "230101000000Z")
    return make_pdf([good, expired, b"\x30\x03\x02\x01\x01"])


def test_signed_pdfs_give_one_fact_for_each_signature(spark, scratch):
    base = os.path.join(scratch, "base")
    spark.createDataFrame([("Arka CA", 1)], "psre_name string, is_active int").write.parquet(f"{base}/provider_whitelist.parquet")
    wh = open_warehouse(spark, os.path.join(scratch, "wh"), base)
    locked = make_pdf([]).replace(b"%%EOF", b"/Encrypt 9 0 R")
    load(staged(spark, [("a.pdf", signed_pdf()), ("plain.pdf", make_pdf([])), ("locked.pdf", locked), ("b.json", envelope("Citra"))]), wh)
    facts = wh.read("fact_verifications").join(wh.read("dim_signer"), "signer_key").join(wh.read("dim_integrity"), "integrity_key")
    rows = {(r["source_id"], r["pos"], r["common_name"], r["status_code"], r["is_trusted"], r["is_expired"], r["validity_days"]) for r in
            facts.select("arrival.source_id", "arrival.pos", "common_name", "status_code", "is_trusted", "is_expired", "validity_days").collect()}
    days = (dt.datetime(2030, 1, 1, 7) - dt.datetime(2024, 7, 1)).days
    assert rows == {("/staging/a.pdf", 0, "Ani", 200, 1, 0, days), ("/staging/a.pdf", 1, "Budi", 1002, 0, 1, 0),
                    ("/staging/a.pdf", 2, "Unknown Signer", 1003, 0, 0, 0), ("/staging/b.json", 0, "Citra", 200, 1, 0, 0)}


def test_a_second_load_does_not_read_the_facts(spark, scratch, monkeypatch):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"))
    files = staged(spark, [("a.json", envelope("Ani", "Budi")), ("b.pdf", signed_pdf())])
    assert load(files, wh).count() == 5
    for method in ("read", "added"):
        plain = getattr(Warehouse, method)

        def guarded(self, name, plain=plain):
            assert name not in ("fact_verifications", "dim_integrity")
            return plain(self, name)

        monkeypatch.setattr(Warehouse, method, guarded)
    assert load(files, wh).count() == 0
    # A changed file is new, and a file that is listed twice counts once.
    changed = staged(spark, [("a.json", envelope("Ani", "Budi", "Citra"))])
    assert load(files.unionByName(changed).unionByName(changed), wh).count() == 3


@pytest.mark.parametrize("broken_table", ["dim_issuer", "dim_integrity", "fact_verifications", "loaded_sources"])
def test_a_load_that_broke_off_is_completed(spark, scratch, monkeypatch, broken_table):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"))
    load(staged(spark, [("old.json", envelope("Old"))]), wh)
    files = staged(spark, [("a.json", envelope("Ani", "Budi"))])
    plain, calls = Warehouse.append, []

    def breaking(self, name, rows):
        calls.append(name)
        if name == broken_table and calls.count(name) == (2 if name == "loaded_sources" else 1):
            raise OSError("made-up failure")
        plain(self, name, rows)

    monkeypatch.setattr(Warehouse, "append", breaking)
    with pytest.raises(OSError):
        load(files, wh)
    monkeypatch.setattr(Warehouse, "append", plain)
    load(files, wh)
    assert wh.read("fact_verifications").count() == wh.read("dim_integrity").count() == 3
    assert load(files, wh).count() == 0
    audit = loaders.audit_warehouse(spark, {name: wh.read(name) for name in STAR_TABLES}).collect()
    assert all(row["n"] == 0 for row in audit)


def test_first_arrival_of_a_signer_wins_over_later_ones(spark, scratch):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"))

    def named(name):
        data = [{"code": 200, "Signer": name, "SHA-1 Fingerprint": "AB:01", "SubjectDN": f"CN={name}, O=Org {name}, C=ID"}]
        return json.dumps({"success": True, "data": data}).encode()

    load(staged(spark, [("z.json", named("Late"))], day=2).unionByName(staged(spark, [("y.json", named("First"))], day=1)), wh)
    load(staged(spark, [("x.json", named("Later"))]), wh)
    assert [(r["common_name"], r["sha1_fingerprint"]) for r in wh.read("dim_signer").collect()] == [("First", "AB01")]


def test_loads_are_idempotent_and_leave_no_orphans(spark, sf0001, scratch):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"))
    files = read_table(spark, sf0001, "staged_files")
    requests = read_table(spark, sf0001, "gateway_requests")
    as_of = ntz_literal(AS_OF)
    first_files = loaders.load_signature_facts(files, wh, as_of, 1719792000000, "Tenant").count()
    first_requests = loaders.load_document_facts(requests, wh).count()
    assert first_files > 0 and first_requests > 0
    assert loaders.load_signature_facts(files, wh, as_of, 1719792000000, "Tenant").count() == 0
    assert loaders.load_document_facts(requests, wh).count() == 0
    fact = wh.read("fact_verifications")
    assert fact.count() == first_files + first_requests
    assert fact.select("verification_id").distinct().count() == fact.count()
    assert wh.read("dim_integrity").count() == fact.count()
    audit = loaders.audit_warehouse(spark, {name: wh.read(name) for name in STAR_TABLES}).collect()
    assert all(r.n == 0 for r in audit), [r for r in audit if r.n]
    assert {r.check for r in audit} == {"orphan", "duplicate"}
    # Every loadable file is loaded; rejected files are not.
    rejected = {r.path for r in loaders.file_rejects(files).collect()}
    loaded = {r.source_id for r in fact.filter(F.col("grain") == "signature").select("arrival.source_id").collect()}
    assert not {p.replace("file:", "") for p in rejected} & loaded


def test_audit_reports_missing_tables(spark, sf001):
    tables = {name: (read_table(spark, sf001, name) if os.path.exists(os.path.join(sf001, f"{name}.parquet"))
                     else None) for name in STAR_TABLES}
    rows = {(r.check, r.table_name, r.column_name): r.n for r in loaders.audit_warehouse(spark, tables).collect()}
    assert rows[("missing_table", "dim_signer", None)] is None
    assert ("orphan", "fact_verifications", "signer_key") not in rows
    assert rows[("orphan", "fact_verifications", "integrity_key")] > 0


def test_requests_are_parsed_once_for_a_batch(spark):
    made_up = [(1, '{"data": [{"Issuer": "CN=Arka CA"}]}', dt.datetime(2024, 3, 1))]
    requests = spark.createDataFrame(made_up, "request_id long, body string, received_at timestamp")
    plan = loaders.document_batch(requests)._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 1
