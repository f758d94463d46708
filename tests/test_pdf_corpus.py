"""Signed-PDF corpus: blobs are found once, certificates decoded, rules applied."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sigaudit.functions.timecols import ntz_literal
from sigaudit.operators import pdf_corpus
from sigaudit.plans import ingest_jobs


def _der(tag: int, body: bytes) -> bytes:
    n = len(body)
    if n < 0x80:
        return bytes([tag, n]) + body
    size = n.to_bytes((n.bit_length() + 7) // 8, "big")
    return bytes([tag, 0x80 | len(size)]) + size + body


def _oid(dotted: str) -> bytes:
    parts = [int(p) for p in dotted.split(".")]
    out = bytes([parts[0] * 40 + parts[1]])
    for p in parts[2:]:
        chunk = [p & 0x7F]
        p >>= 7
        while p:
            chunk.insert(0, 0x80 | (p & 0x7F))
            p >>= 7
        out += bytes(chunk)
    return _der(0x06, out)


def _name(pairs) -> bytes:
    oids = {"CN": "2.5.4.3", "O": "2.5.4.10", "C": "2.5.4.6"}
    rdns = b"".join(_der(0x31, _der(0x30, _oid(oids[k]) + _der(0x0C, v.encode()))) for k, v in pairs)
    return _der(0x30, rdns)


def make_blob(subject, issuer, serial: int, not_before: str, not_after: str) -> bytes:
    """A CMS SignedData blob holding one certificate; made up for the test."""
    alg = _der(0x30, _oid("1.2.840.113549.1.1.11") + b"\x05\x00")
    validity = _der(0x30, _der(0x17, not_before.encode()) + _der(0x17, not_after.encode()))
    tbs = _der(0x30, _der(0xA0, _der(0x02, b"\x02")) + _der(0x02, serial.to_bytes(3, "big")) + alg
               + _name(issuer) + validity + _name(subject) + _der(0x30, b""))
    cert = _der(0x30, tbs + alg + _der(0x03, b"\x00\x01"))
    signed = _der(0x30, _der(0x02, b"\x01") + _der(0x31, b"") + _der(0x30, _oid("1.2.840.113549.1.7.1"))
                  + _der(0xA0, cert))
    return _der(0x30, _oid("1.2.840.113549.1.7.2") + _der(0xA0, signed))


def make_pdf(blobs, annotations=()) -> bytes:
    """A tiny PDF with signature dictionaries; made up for the test."""
    objs = ["<< /Type /Catalog /Pages 2 0 R >>"]
    for blob in blobs:
        objs.append("<< /Type /Sig /Filter /Adobe.PPKLite /ByteRange [0 1 2 3] /Contents <"
                    + blob.hex().upper() + "0000" * 8 + "> >>")
    for subtype in annotations:
        objs.append(f"<< /Type /Annot /Subtype /{subtype} /Rect [0 0 1 1] >>")
    body = "%PDF-1.7\n" + "".join(f"{i + 1} 0 obj\n{o}\nendobj\n" for i, o in enumerate(objs)) + "%%EOF\n"
    return body.encode("latin-1")


def test_pdf_corpus_end_to_end(spark):
    good = make_blob([("CN", "Ani"), ("O", "PT Contoh"), ("C", "ID")], [("CN", "Arka CA G1"), ("C", "ID")],
                     0x0A1B2C, "240101000000Z", "300101000000Z")
    expired = make_blob([("O", "Budi Org")], [("CN", "Arka CA G1")], 5, "200101000000Z", "230101000000Z")
    foreign = make_blob([("CN", "Citra")], [("CN", "Other CA")], 6, "240101000000Z", "300101000000Z")
    files = spark.createDataFrame([
        ("file:/staging/a.pdf", dt.datetime(2024, 1, 1), make_pdf([good, good, b"\x30\x03\x02\x01\x01"])),
        ("file:/staging/b.PDF", dt.datetime(2024, 1, 2), make_pdf([expired, foreign], ["Widget", "Text"])),
        ("file:/staging/c.pdf", dt.datetime(2024, 1, 3), make_pdf([])),
        ("file:/staging/d.pdf", dt.datetime(2024, 1, 4), make_pdf([good]).replace(b"%%EOF", b"/Encrypt 9 0 R"))],
        "path string, modification_time timestamp, content binary").withColumn("length", F.length("content"))
    sigs = pdf_corpus.harvest_pdf_signatures(files)
    found = sorted((r.path.rsplit("/", 1)[1], r.sig_index) for r in sigs.collect())
    assert found == [("a.pdf", 0), ("a.pdf", 2), ("b.PDF", 0), ("b.PDF", 1)]
    assert [r.path for r in pdf_corpus.pdf_rejects(files).collect()] == ["file:/staging/d.pdf"]
    inv = {(r.path.rsplit("/", 1)[1], r.sig_index): r
           for r in pdf_corpus.certificate_inventory(sigs, ntz_literal("2024-07-01 00:00:00")).collect()}
    a = inv[("a.pdf", 0)]
    assert (a.decoded, a.signer, a.subject_dn, a.issuer_dn, a.serial_number, a.sig_algo) == (
        True, "Ani", "CN=Ani, O=PT Contoh, C=ID", "CN=Arka CA G1, C=ID", "A1B2C", "sha256WithRSAEncryption")
    assert a.valid_until == dt.datetime(2030, 1, 1, 7, 0, 0) and a.is_expired is False
    assert inv[("b.PDF", 0)].signer == "Budi Org" and inv[("b.PDF", 0)].is_expired is True
    assert inv[("a.pdf", 2)].decoded is False
    whitelist = spark.createDataFrame([("ARKA", 1)], "psre_name string, is_active int")
    trust = {(r.path.rsplit("/", 1)[1], r.sig_index): r
             for r in pdf_corpus.classify_signature_trust(pdf_corpus.certificate_inventory(
                 sigs, ntz_literal("2024-07-01 00:00:00")), whitelist).collect()}
    assert (trust[("a.pdf", 0)].code, trust[("a.pdf", 0)].certificate_status) == (200, "Certificate Not Expire")
    assert (trust[("a.pdf", 2)].code, trust[("a.pdf", 2)].sig_status) == (1003, "invalid")
    assert (trust[("b.PDF", 0)].code, trust[("b.PDF", 0)].chain_status) == (1002, "verified")
    assert (trust[("b.PDF", 1)].code, trust[("b.PDF", 1)].certificate_status) == (1002, "Untrusted")
    flags = {(r.path.rsplit("/", 1)[1], r.sig_index): r.hash_status
             for r in pdf_corpus.flag_annotated_documents(sigs).collect()}
    assert flags == {("a.pdf", 0): "Valid", ("a.pdf", 2): "Valid", ("b.PDF", 0): "Invalid", ("b.PDF", 1): "Invalid"}


def test_signatures_written_as_literal_strings():
    """The files are made up for the test."""
    blob = _der(0x30, b"(a)) \\ \r\n\x00\xff(")
    escaped = blob.replace(b"\\", b"\\\\").replace(b"(", b"\\(").replace(b")", b"\\051").replace(b"\r", b"\\r").replace(b"\xff", b"\\\n\\377")
    page = b"4 0 obj\n<< /Length 60 >>\nstream\n(/Encrypt << /Type /Sig /Contents <3000> >>) Tj\nendstream\nendobj\n"
    note = b"5 0 obj\n<< /Subtype /Text /Rect [0 0 1 1] /Contents (/Encrypt (<< /Type /Sig)) >>\nendobj\n"
    signature = b"6 0 obj\n<< /ByteRange[0 1 2 3]/Contents(" + escaped + b"(in (side)))/M (D:2024) >>\nendobj\n"
    assert pdf_corpus.read_pdf(page + note + signature) == (False, False, ["Text"], [(0, blob + b"(in (side))")])
    assert pdf_corpus.read_pdf(signature + b"trailer << /Encrypt 9 0 R >>") == (True, False, [], [])


def test_signature_contents_end_where_their_header_says(spark):
    long = _der(0x30, bytes(range(1, 200)) + b"\x00\x00")
    cases = [(_der(0x30, b"\x05\x00"), 6), (long, 40), (b"\x04\x01\x07", 3), (b"", 8)]
    rows = spark.createDataFrame([(i, blob.hex() + "00" * padding) for i, (blob, padding) in enumerate(cases)], "i int, contents string")
    found = rows.select("i", F.unhex(pdf_corpus._without_padding(F.col("contents"))).alias("blob")).orderBy("i").collect()
    assert [bytes(row.blob) for row in found] == [blob for blob, _ in cases]


def test_jobs_read_the_signed_pdfs_of_the_staging_folder(spark, sf0001):
    signatures = ingest_jobs.harvest_pdf_signatures_report(spark, sf0001).count()
    assert signatures > 0
    assert ingest_jobs.certificate_inventory_report(spark, sf0001).filter("decoded").count() > 0
    assert ingest_jobs.classify_signature_trust_report(spark, sf0001).count() == signatures
    flags = ingest_jobs.flag_annotated_documents_report(spark, sf0001)
    assert {row.hash_status for row in flags.collect()} == {"Valid", "Invalid"}


def test_certificates_are_not_gathered_into_large_batches(spark):
    blobs = spark.createDataFrame([(b"no certificate",)], "blob binary").select(pdf_corpus.decode_certificate("blob").alias("cert"))
    assert "ArrowEvalPython" not in blobs._jdf.queryExecution().executedPlan().toString()
    assert not blobs.first()["cert"]["decoded"]
