"""Hand-worked cases for thresholds, aliases, hashing rules and edge rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sigaudit.functions import dn
from sigaudit.functions.identity import file_document_id, file_fingerprint
from sigaudit.functions.timecols import epoch_ms_to_wib, instant_literal, ntz_literal
from sigaudit.operators import behaviour, crawl, enrich, forensics, reports
from sigaudit.sources import gateway, staging
from sigaudit.sources.tables import read_table


def test_file_path_identities(spark):
    df = spark.createDataFrame([("No Signer Found", "N/A", "-", None, "file:/staging/a.json", 1772080637768),
                                ("x", "y", "z", "ab:cd:01", "/staging/a.json", 1772080637768)],
                               "s string, d string, n string, f string, p string, ms bigint")
    got = df.select(file_fingerprint(F.col("f"), F.col("s"), F.col("d"), F.col("n")).alias("fp"),
                    file_document_id(F.col("p"), F.col("ms")).alias("doc")).collect()
    assert got[0].fp == "207EEEEED529F6085B7423B6AD4B726085B45713"
    assert got[1].fp == "ABCD01"
    assert got[0].doc == got[1].doc == "DOC-C5502FC1F9121D1D"


def _requests(spark, bodies):
    rows = [(i + 1, dt.datetime(2026, 2, 26, 4, 37, 17), json.dumps(b) if not isinstance(b, str) else b)
            for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string")
    return gateway.parse_gateway_requests(df)


def test_gateway_fingerprints(spark):
    # Certificates below are made-up test values, not real certificates.
    sigs = [{"SHA-1 Fingerprint": "ab:cd:01"}, {"Certificate": "YWJj"},
            {"Certificate": "Self-Signed", "Serial Number": "0A1B"}, {"Certificate": "!!!"}]
    reqs = _requests(spark, [{"verification_result": [s], "status": "valid_ideal", "timestamp": 1772080637768}
                             for s in sigs])
    got = {r.request_id: (r.fingerprint, r.source) for r in enrich.resolve_fingerprints(reqs).collect()}
    assert got[1] == ("ABCD01", "supplied")
    assert got[2] == ("A9993E364706816ABA3E25717850C26C9CD0D89D", "certificate")
    assert got[3] == ("3DAD47BAB516180EE9F873EE4062444EF0508CCE", "serial")
    assert got[4][1] == "request"


def test_gateway_time_and_status(spark):
    reqs = _requests(spark, [
        {"verification_result": [{"timestamp signature": "verified", "File hash Validation": True}],
         "status": "not_ideal", "fileName": "", "timestamp": 1772080637768},
        {"verification_result": [{"File hash Validation": "true"}], "status": "invalid", "fileName": "Tdoc.pdf",
         "timestamp": 1772080637768},
        {"verification_result": [{}], "status": "invalid", "fileName": "doc.pdf", "timestamp": 1772080637768},
    ])
    times = enrich.localize_event_time(reqs).orderBy("request_id").collect()
    assert times[0].wib_time == dt.datetime(2026, 2, 26, 11, 37, 17)
    assert times[0].stamp == "20260226113717" and times[0].date_key == 2026022611
    status = {r.request_id: r for r in enrich.derive_gateway_status(reqs).collect()}
    assert status[1].doc_id == "DOC-20260226113717" and status[1].is_trusted == 1
    assert status[1].tsa_status == "eSign Timestamp Service"
    assert status[2].doc_id == "DOC-20260226113717" and status[2].hash_status == "Hash Invalid"
    assert status[3].doc_id == "doc.pdf" and status[3].tsa_status == "Not Provided"


def test_reasons_and_rollup(spark):
    reqs = _requests(spark, [
        {"verification_result": [{"Reason ": "  ", "Reason": "x", "LTV": "Support LTV"}, {"Certificate": "A"}],
         "status": "invalid"},
        {"verification_result": [{"Alasan": " Setuju ✓ ", "LTV": "Support LTV"}], "status": "valid_ideal"},
        {"verification_result": [{"Certificate": "Self-Signed", "LTV": "Support LTV", "error": " bad "}],
         "status": "bad"},
    ])
    reasons = {r.request_id: r for r in enrich.sanitize_reasons(reqs).collect()}
    assert reasons[1].reason == "N/A" and reasons[1].error_text == "Validation Warning"
    assert reasons[2].reason == "Setuju ✓" and reasons[2].error_text == "No Error Detected"
    assert reasons[3].error_text == "bad"
    roll = {r.request_id: r for r in enrich.document_ltv_rollup(reqs).collect()}
    assert roll[1].ltv_status == "LTV Not Supported"
    assert roll[1].reason == "Found 2 signatures. Technical LTV Issues detected."
    assert roll[2].reason == "Found 1 signatures. All signatures support LTV."
    assert roll[3].reason == "Found 1 signatures. Untrusted Self-Signed Certificate detected."


def test_gateway_rejects(spark, scratch):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), '{"verification_result": []}'),
                                (2, dt.datetime(2024, 1, 1), '{"status": "x"'),
                                (3, dt.datetime(2024, 1, 1), '{"verification_result": [{}]}')],
                               "request_id bigint, received_at timestamp, body string")
    assert {r.request_id for r in gateway.gateway_rejects(df).collect()} == {1, 2}
    accepted = gateway.read_gateway_requests(df).collect()
    assert [(r.request_id, r.status, r.n_signatures) for r in accepted] == [(3, None, 1)]
    assert accepted[0].ts_ms == 1704067200000
    rejects = f"{scratch}/gateway-rejects"
    for _ in range(2):
        assert gateway.read_gateway_requests(df, rejects_path=rejects).count() == 1
    stored = spark.read.parquet(rejects).collect()
    assert sorted(r.request_id for r in stored) == [1, 2] and all(r.reason for r in stored)


def test_distinguished_names(spark):
    df = spark.createDataFrame([("DC=corp, CN=A, CN=B, C=SG",), ("None",), (None,), ("cn = x , o=Y",)], "d string")
    d = F.col("d")
    got = df.select(dn.file_rule(d, "CN"), dn.file_rule(d, "O"), dn.file_rule(d, "C"),
                    dn.gateway_rule(d, "CN"), dn.gateway_rule(d, "O"), dn.gateway_rule(d, "C")).collect()
    assert tuple(got[0]) == ("B", "Personal", "SG", "A", "Unknown", "SG")
    assert tuple(got[1]) == ("Unknown", "Personal", "ID", "Unknown", "Unknown", "Unknown")
    assert tuple(got[2]) == ("Unknown", "Personal", "ID", "Unknown", "Unknown", "Unknown")
    assert tuple(got[3])[:2] == ("x", "Y")


def test_accredited_matching(spark):
    issuers = spark.createDataFrame([("k1", "CN=Provida CA, O=Provida"), ("k2", "CN=Vida Root"),
                                     ("k3", "CN=Other"), ("k4", "CN=Old CA, O=Oldco")],
                                    "issuer_key string, full_distinguished_name string")
    whitelist = spark.createDataFrame([("VIDA", 1), ("OLDCO", 0), ("ROOT", 1)], "psre_name string, is_active int")
    got = {r.issuer_key: (r.accredited, r.matched) for r in enrich.match_accredited_issuers(issuers, whitelist).collect()}
    assert got == {"k1": (1, ["VIDA"]), "k2": (1, ["ROOT", "VIDA"]), "k3": (0, []), "k4": (0, [])}


def _files(spark, items):
    rows = [(f"file:/staging/{name}", dt.datetime(2024, 1, 1, 0, 0, i), len(body), body)
            for i, (name, body) in enumerate(items)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_scan_staging_kinds(spark):
    files = _files(spark, [(n, b"x") for n in ["a.pdf", "B.JSON", "~$c.pdf", ".d.pdf", "e.tmp", "f.csv"]]
                   + [("sub/g.json", b"x")])
    got = {r.file_name: r.kind for r in staging.scan_staging(files).collect()}
    assert got == {"a.pdf": "pdf", "B.JSON": "json", "f.csv": "reject"}


def test_envelopes_failure_rows_and_aliases(spark):
    # Envelopes below are made up for the test.
    ok = {"code": 200, "timestamp": 1772080637768, "success": "TRUE",
          "data": [{"Signer ": "A", "SerialNumber": "01", "Issuer": "CN=X", "code": "1002"},
                   {"Signer": "", "Signer ": "B", "Validity": "", "code": None}]}
    unsigned = {"code": 1001, "success": False, "message": "no signature", "data": []}
    empty_ok = {"code": 200, "success": True, "data": []}
    files = _files(spark, [("a.json", json.dumps(ok).encode()), ("b.json", json.dumps(unsigned).encode()),
                           ("c.json", json.dumps(empty_ok).encode()), ("d.json", b'{"a": 1, "a": 2}'),
                           ("e.json", "﻿".encode() + json.dumps(empty_ok).encode()), ("f.json", b"[1]")])
    rows = {(r.path.rsplit("/", 1)[1], r.pos): r for r in staging.read_envelopes(files).collect()}
    assert set(rows) == {("a.json", 0), ("a.json", 1), ("b.json", 0), ("c.json", 0), ("e.json", 0)}
    a0, a1 = rows[("a.json", 0)], rows[("a.json", 1)]
    assert (a0.signer, a0.serial_number, a0.issuer_dn, a0.code, a0.failed) == ("A", "01", "CN=X", 1002, False)
    assert (a1.signer, a1.validity, a1.code) == ("B", None, None)
    b0 = rows[("b.json", 0)]
    assert (b0.failed, b0.code, b0.issuer_dn, b0.serial_number, b0.ltv) == (True, 1001, "-", "-", "Not Support LTV")
    assert rows[("c.json", 0)].event_ms is None
    status = {(r.path.rsplit("/", 1)[1], r.pos): r for r in
              enrich.derive_verification_status(staging.parse_envelopes(files)).collect()}
    assert status[("b.json", 0)].status_type == "Unsigned"
    assert status[("c.json", 0)].is_trusted == 0 and status[("c.json", 0)].status_type == "Not Trusted"
    assert status[("c.json", 0)].hash_status == "Invalid"
    rejects = {r.path.rsplit("/", 1)[1] for r in staging.envelope_rejects(files).collect()}
    assert rejects == {"d.json", "f.json"}


def test_crawl_cleaning_and_names(spark):
    raw = spark.createDataFrame([
        ("2024-01-01 09:00:00", " dirga ", "a.tar.gz", "https://x/a.tar.gz?t=1", "FAILED_HTTP_404"),
        ("bad", None, "None", None, "VALIDATION_FAILED_HTML"),
        ("2024-01-02 10:00:00", "", "N/A", "u", "ERROR_Timeout")], "timestamp string, psre_name string, "
        "file_name string, source_url string, status string")
    clean = crawl.clean_crawl_log(crawl.read_crawl_log(raw, distinct=False),
                                  ntz_literal("2024-07-01 00:00:00")).collect()
    assert [r.status for r in clean] == ["FAILED_SERVER", "VALIDATION_FAILED_SERVER", "ERROR_Timeout"]
    assert [r.file_type for r in clean] == ["GZ", "UNKNOWN", "UNKNOWN"]
    assert clean[1].file_name == "N/A" and clean[1].fetch_date is None
    assert clean[1].timestamp == dt.datetime(2024, 7, 1) and clean[0].psre_name == "DIRGA"
    assert clean[0].source_url == "https://x/a.tar.gz" and clean[2].psre_name is None
    urls = spark.createDataFrame([(1, "Acme CA", "https://ca.example/r/root%20g1.crt?t=1"),
                                  (2, "B", "https://ca.example/dir/")], "seq long, psre_name string, url string")
    names = {r.seq: r.file_name for r in crawl.name_assets(urls, 1700000000).collect()}
    assert names == {1: "AcmeCA_root20g1.crt", 2: "B_extracted_asset_1700000000.pdf"}


def test_reconciliation_verdicts(spark):
    log = spark.createDataFrame([(1, "P", "a.pdf", "SUCCESS"), (2, "P", "b.pdf", "SUCCESS"),
                                 (3, "P", " nan ", "SUCCESS"), (4, "P", None, "SUCCESS"),
                                 (5, "P", "a.pdf", "SUCCESS_CACHED")],
                                "line long, psre_name string, file_name string, status string")
    manifest = spark.createDataFrame([("/d/a.pdf", "a.pdf", False), ("/d/b.pdf", "b.pdf", True)],
                                     "path string, file_name string, is_dir boolean")
    rec = {r.line: r.verdict for r in crawl.reconcile_files(log, manifest).collect()}
    assert rec == {1: "VALIDATED", 2: "FILE_MISSING", 3: "LOG_CORRUPTION"}
    verdict = crawl.reconciliation_verdict(crawl.reconcile_files(log.filter("line <= 2"), manifest)).collect()[0]
    assert (verdict.validated, verdict.total, verdict.verdict) == (1, 2, "GHOSTING")
    empty = crawl.reconciliation_verdict(crawl.reconcile_files(log.filter("line > 4"), manifest)).collect()[0]
    assert empty.verdict == "NOTHING_TO_AUDIT"


def test_retention_edges(spark):
    as_of = dt.datetime(2024, 4, 1, 0, 0, 0)
    manifest = spark.createDataFrame([
        ("/staging/a.json", "a.json", as_of - dt.timedelta(seconds=3600), False),
        ("/staging/b.json", "b.json", as_of - dt.timedelta(seconds=3601), False),
        ("/staging/.gitkeep", ".gitkeep", as_of - dt.timedelta(days=9), False),
        ("/staging/sub", "sub", as_of - dt.timedelta(days=9), True),
        ("/staging/sub/c.json", "c.json", as_of - dt.timedelta(days=9), False)],
        "path string, file_name string, modified_at timestamp, is_dir boolean")
    got = [r.path for r in crawl.retention_plan(manifest, instant_literal("2024-04-01 00:00:00")).collect()]
    assert got == ["/staging/b.json"]


def test_fetch_classification_order(spark):
    responses = spark.createDataFrame([
        (1, "P", "https://x/a.pdf", None, "application/pdf", None, 200),
        (2, "P", "https://x/a.pdf", None, "application/pdf", None, 200),
        (3, "P", "https://x/b.pdf", "SSLError", None, None, None),
        (4, "P", "https://x/c.pdf", None, "Text/HTML; charset=utf-8", None, 200),
        (5, "P", "https://x/d.pdf", None, "application/pdf", None, 404),
        (6, "P", "https://x/e.pdf", None, "application/pdf", None, 200),
        (7, "P", "https://x/f.pdf", None, "application/pdf", "Timeout", None)],
        "seq long, psre_name string, url string, head_error string, content_type string, get_error string, "
        "http_status int").withColumn("fetched_at", F.lit(dt.datetime(2024, 1, 1)))
    manifest = spark.createDataFrame([("/d/P_e.pdf", "P_e.pdf", False)], "path string, file_name string, is_dir boolean")
    got = {r.seq: (r.status, r.file_name) for r in crawl.classify_fetches(responses, manifest, 0).collect()}
    assert got == {1: ("SUCCESS", "P_a.pdf"), 2: ("SUCCESS_CACHED", "P_a.pdf"), 3: ("ERROR_SSLError", "N/A"),
                   4: ("VALIDATION_FAILED_HTML", "N/A"), 5: ("FAILED_HTTP_404", "N/A"),
                   6: ("SUCCESS_CACHED", "P_e.pdf"), 7: ("ERROR_Timeout", "N/A")}


def test_asset_links_from_pages(spark):
    # A made-up provider page with links in every form.
    html = ("<html><!-- <a href='/hidden.pdf'>x</a> --><script>var a='<a href=\"/s.crt\">';</script>"
            "<a href=\"https://cdn.example/root.crt\">r</a><a href='//cdn.example/x.cer'>x</a>"
            "<a class=k href=/files/a.pdf>a</a><a href=\"../up/b.crl?x=1&amp;y=2\">b</a>"
            "<a href=\"./c.PDF\">c</a><a href=\"/files/a.pdf\">dup</a><a href=\"/page.html\">p</a></html>")
    pages = spark.createDataFrame([(1, "P", "https://ca.example/repo/index.html", html),
                                   (2, "Q", "https://q.example/", "<a href='/x.html'>x</a>"),
                                   (3, "R", "https://r.example/", None)],
                                  "page_id long, psre_name string, base_url string, html string")
    got = {(r.page_id, r.url, r.status) for r in crawl.harvest_asset_links(pages).collect()}
    assert got == {(1, "https://cdn.example/root.crt", "FOUND"), (1, "https://cdn.example/x.cer", "FOUND"),
                   (1, "https://ca.example/files/a.pdf", "FOUND"), (1, "https://ca.example/up/b.crl?x=1&y=2", "FOUND"),
                   (2, "https://q.example/", "NO_FILES"), (3, "https://r.example/", "CONNECTION_ERROR")}


def test_behaviour_score_table(spark):
    cases = [(f, t, loc) for f in (0.2, 0.6, 1.0) for t in (0.1, 1.0) for loc in (0.0, 1.0)]
    expected_saw = [0.10, 0.50, 0.28, 0.68, 0.26, 0.66, 0.44, 0.84, 0.42, 0.82, 0.60, 1.00]
    expected_wp = [0.05, 0.33, 0.08, 0.53, 0.08, 0.51, 0.13, 0.82, 0.10, 0.63, 0.16, 1.00]
    df = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)],
                               "event_id long, frequency double, time double, location_change double")
    got = behaviour.compare_risk_methods(df).orderBy("event_id").collect()
    assert [r.saw for r in got] == expected_saw
    assert [r.wp for r in got] == expected_wp
    assert [r.saw_label for r in got][:4] == ["SAFE", "WARNING", "SAFE", "WARNING"]
    assert [r.wp_label for r in got][-3:] == ["WARNING", "SAFE", "CRITICAL"]


def test_behaviour_thresholds(spark):
    base = dt.datetime(2024, 1, 1, 5, 0, 0)  # WIB 12:00, not a night hour
    rows = []
    for user, n in ((1, 20), (2, 21), (3, 50), (4, 51)):
        rows += [(user * 1000 + i, user, base + dt.timedelta(minutes=i), json.dumps({"k": 0})) for i in range(n)]
    rows += [(9001, 9, dt.datetime(2024, 1, 1, 21, 0), '{"k": 1}'),   # WIB 04:00
             (9002, 9, dt.datetime(2024, 1, 1, 22, 0), '{"k": 2}'),   # WIB 05:00
             (9003, 9, dt.datetime(2024, 1, 1, 15, 0), '{"k": 1}'),   # WIB 22:00
             (9004, 9, dt.datetime(2024, 1, 1, 16, 0), '{"k": 1}'),   # WIB 23:00
             (9005, 9, dt.datetime(2024, 3, 20, 16, 0), '{"k": 0}')]  # later bucket, location changes
    events = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp_ntz, props string")
    got = {r.event_id: r for r in behaviour.behaviour_risk(behaviour.activity_from_events(events)).collect()}
    assert [got[u * 1000 + n - 1].frequency for u, n in ((1, 20), (2, 21), (3, 50), (4, 51))] == [0.2, 0.6, 0.6, 1.0]
    assert [got[e].time for e in (9001, 9002, 9003, 9004)] == [1.0, 0.1, 0.1, 1.0]
    assert got[9003].location_change == 0.0 and got[9004].location_change == 0.0
    assert got[9001].location_change == 0.0 and got[9002].location_change == 1.0
    assert got[9005].location_change == 1.0


def test_document_risk_table(spark):
    # (untrusted, expired, days, reason) as in the worked table; is_trusted = 1 - untrusted.
    rows = [(0, 0, 365, None), (0, 0, 0, None), (0, 0, 365, "Technical LTV Issues detected."),
            (1, 0, 365, "Technical"), (1, 0, 365, "Self-Signed"), (1, 1, 0, ""), (1, 1, 0, "Untrusted")]
    detail = spark.createDataFrame([(str(i), 1 - u, e, d, r) for i, (u, e, d, r) in enumerate(rows)],
                                   "verification_id string, is_trusted int, is_expired int, validity_days int, "
                                   "reason string")
    got = forensics.score_detail(detail).orderBy("verification_id").collect()
    finals = [round(r.final_risk, 4) for r in got]
    assert finals == [0.0003, 0.0612, 0.2403, 0.3995, 0.5595, 0.6, 1.0]
    assert [r.urgency for r in got] == ["LOW/SAFE"] * 4 + ["MODERATE", "MODERATE", "CRITICAL"]
    alone = forensics.score_detail(detail.filter("verification_id = '0'")).collect()[0]
    assert round(alone.final_risk, 2) == 0.30


def test_alert_and_churn_edges(spark):
    fact = spark.createDataFrame([(str(i), 0, dt.datetime(2024, 1, 2), "c1") for i in range(11)],
                                 "verification_id string, is_trusted int, signing_time timestamp_ntz, corpo_key string")
    fact = fact.withColumn("validity_days", F.lit(None).cast("int"))
    assert not reports.untrusted_alert(fact.limit(10), "2024-01-01", "2024-01-31").collect()[0].alert
    assert reports.untrusted_alert(fact, "2024-01-01", "2024-01-31").collect()[0].alert
    kpis = reports.trust_kpis(fact, "2025-01-01", "2025-01-31").collect()[0]
    assert tuple(kpis) == (0, 0, 0, 0.0, 0.0, 0)
    corp = spark.createDataFrame([("c1", "Acme")], "corpo_key string, corpo_name string")
    assert reports.churn_risk(fact, corp, "2024-01-09 00:00:00", 7).count() == 0
    assert reports.churn_risk(fact, corp, "2024-01-09 00:00:01", 7).count() == 1


def test_paginate_clamps(spark):
    ranked = spark.range(1, 22).withColumnRenamed("id", "rank")
    page = forensics.paginate(ranked, 9, 10).collect()
    assert [(r.rank, r.page_number, r.page_count) for r in page] == [(21, 3, 3)]
    empty = forensics.paginate(ranked.filter("rank < 0"), 1, 10)
    assert empty.count() == 0
    with pytest.raises(ValueError):
        forensics.paginate(ranked, 1, 7)


def test_epoch_to_wib(spark):
    got = spark.range(1).select(epoch_ms_to_wib(F.lit(1772080637768)).alias("t")).collect()[0].t
    assert got == dt.datetime(2026, 2, 26, 11, 37, 17)


def test_a_page_is_that_of_the_whole_ranked_log(spark, sf0001):
    fact, *dimensions = (read_table(spark, sf0001, name) for name in (
        "fact_verifications", "dim_integrity", "dim_issuer", "dim_corporate"))
    detail = forensics.verification_detail(fact, *dimensions, "2024-01-01", "2024-03-31")
    ranked = forensics.forensic_log(detail)
    for page in (1, 4, 10_000):
        wanted = forensics.paginate(ranked, page, 10).collect()
        assert wanted and sorted(forensics.forensic_page(detail, page, 10).collect()) == sorted(wanted)
    none = forensics.forensic_page(detail.limit(0), 3, 10)
    assert none.collect() == []


def test_trailing_counts_of_one_busy_user(spark):
    # Made-up events of one user around the edges of the 30 days, and some without a time.
    start = dt.datetime(2024, 1, 1, 12)
    minutes = [0, 0, 1, 30 * 1440, 30 * 1440 + 1, 30 * 1440 + 2, 60 * 1440, 61 * 1440] + [i * 600 for i in range(150)]
    rows = [(i, 1, start + dt.timedelta(minutes=m), "a") for i, m in enumerate(minutes)] + [(900, 1, None, "a")]
    activity = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp_ntz, location string").withColumn("wib", F.col("ts"))
    got = {row["event_id"]: row["frequency"] for row in behaviour.behaviour_risk(activity).collect()}
    for i, _, ts, _ in rows[:-1]:
        count = sum(1 for row in rows[:-1] if ts - dt.timedelta(days=30) <= row[2] <= ts)
        assert got[i] == (1.0 if count > 50 else 0.6 if count > 20 else 0.2), (i, count)
    assert got[900] == 0.2
