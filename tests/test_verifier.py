"""Verifier responses for a hand-built staging listing, one response per admitted file."""

from __future__ import annotations

import datetime as dt
import json

from sigaudit.functions.timecols import ntz_literal
from sigaudit.operators import verifier
from sigaudit.sources import staging
from tests.test_pdf_corpus import make_blob, make_pdf

NOW_MS = 1_712_000_000_000
STAMP = dt.datetime(2024, 3, 1, 8, 0, 0)

# Made-up staged files for the test: a good envelope (one key with a stray
# space), an envelope without usable data, broken JSON, an unsigned PDF, an
# encrypted one, an unsupported extension, a temporary file and a file in a sub-folder.
GOOD = {"code": 200, "success": True, "timestamp": 1709280000000,
        "data": [{"code": 200, "Signer": "Ana", "Issuer": "CN=A CA"},
                 {"code": 1002, "Signer ": "Budi", "Serial Number": "01AB"}]}
FAILED = {"code": 500, "success": False, "message": "certificate unreadable"}
FILES = [
    ("/staging/good.json", json.dumps(GOOD).encode()),
    ("/staging/failed.JSON", json.dumps(FAILED).encode()),
    ("/staging/broken.json", b'{"code": 200, "data": ['),
    ("/staging/unsigned.pdf", b"%PDF-1.4\n1 0 obj << /Type /Catalog >> endobj\n%%EOF\n"),
    ("/staging/signed.pdf", make_pdf([make_blob([("CN", "Citra")], [("CN", "A CA")], 9, "240101000000Z", "300101000000Z")])),
    ("/staging/locked.pdf", b"%PDF-1.4\n1 0 obj << /Type /Catalog >> endobj\ntrailer << /Encrypt 9 0 R >>\n%%EOF\n"),
    ("/staging/notes.txt", b"hello"),
    ("/staging/scratch.tmp", b"{}"),
    ("/staging/archive/old.json", json.dumps(GOOD).encode()),
]


def _listing(spark):
    rows = [(path, STAMP, len(content), bytearray(content)) for path, content in FILES]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_one_response_per_admitted_file(spark):
    whitelist = spark.createDataFrame([("A CA", 1)], "psre_name string, is_active int")
    got = {r["path"]: r for r in verifier.verification_report(_listing(spark), whitelist, ntz_literal("2024-04-02 02:33:20"), NOW_MS).collect()}
    assert set(got) == {"/staging/good.json", "/staging/failed.JSON", "/staging/broken.json",
                        "/staging/unsigned.pdf", "/staging/signed.pdf", "/staging/locked.pdf", "/staging/notes.txt"}
    assert all(r["timestamp"] == NOW_MS for r in got.values())

    good = got["/staging/good.json"]
    assert (good["code"], good["message"], good["reason"], good["success"], good["n_entries"]) == \
        (200, "Success", "", True, 2)
    entries = json.loads(good["data"])
    assert [e["signer"] for e in entries] == ["Ana", "Budi"]
    assert [e["code"] for e in entries] == [200, 1002]
    assert entries[1]["serial_number"] == "01AB"

    failed = got["/staging/failed.JSON"]
    assert (failed["code"], failed["success"], failed["n_entries"]) == (200, True, 1)
    assert json.loads(failed["data"])[0]["error_message"] == "certificate unreadable"

    broken = got["/staging/broken.json"]
    assert (broken["code"], broken["message"], broken["success"], broken["n_entries"], broken["data"]) == \
        (500, "Failed", False, 0, "[]")
    assert broken["reason"] == "not a single valid JSON object"

    pdf = got["/staging/unsigned.pdf"]
    assert (pdf["code"], pdf["success"], pdf["n_entries"], pdf["data"]) == (200, True, 0, "[]")

    signed = got["/staging/signed.pdf"]
    assert (signed["code"], signed["success"], signed["n_entries"]) == (200, True, 1)
    entry = json.loads(signed["data"])[0]
    assert (entry["signer"], entry["code"], entry["chain"], entry["hash_text"]) == ("Citra", 200, "verified", "Valid")

    locked = got["/staging/locked.pdf"]
    assert (locked["code"], locked["success"], locked["reason"], locked["n_entries"]) == (500, False, "encrypted PDF", 0)

    txt = got["/staging/notes.txt"]
    assert (txt["code"], txt["success"], txt["reason"], txt["n_entries"]) == \
        (500, False, "unsupported file extension .txt", 0)


def test_reading_envelopes_records_unreadable_files(spark, scratch):
    rejects = f"{scratch}/envelope-rejects"
    for _ in range(2):
        rows = staging.read_envelopes(_listing(spark), rejects_path=rejects).collect()
    assert sorted({r.path for r in rows}) == ["/staging/failed.JSON", "/staging/good.json"]
    stored = spark.read.parquet(rejects).collect()
    assert [(r.path, r.reason) for r in stored] == [("/staging/broken.json", "not a single valid JSON object")]
