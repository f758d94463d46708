"""Signed-PDF corpus: signature blobs, certificate fields and trust triage.

This is metadata triage, never cryptographic verification: a signature is
judged by its first certificate's expiry and by whether its issuer names an
accredited provider.

* :func:`harvest_pdf_signatures` walks the tokens of each PDF on the executors and
  finds signature dictionaries (``/Type /Sig`` or a ``/ByteRange``) and their
  ``/Contents``, written in hex or as a literal string.  Page streams and the text
  inside strings are stepped over, so keywords in them count for nothing.
  Signatures found through form fields and through the object scan are the same
  dictionaries, so one blob counts once (deduplicated by content hash).
  Annotation subtypes are collected too; widgets, links and popups are not real
  annotations.  Encrypted files are rejects, and files with compressed object
  streams are marked because annotations there cannot be seen.
* :func:`certificate_inventory` decodes the first certificate of each CMS
  blob with a small DER reader running on executors (a Python UDF), then derives the signer, expiry and fingerprint with native columns.
* :func:`classify_signature_trust` and :func:`flag_annotated_documents` are
  column rules over those tables.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigaudit.functions.identity import file_document_id, file_fingerprint
from sigaudit.functions.timecols import epoch_seconds_to_wall, instant_epoch_ms, ntz_epoch_micros, wall_clock_text
from sigaudit.operators import enrich
from sigaudit.sources.staging import ENTRY_ALIASES, admitted_files

_TOKEN = re.compile(rb"%[^\r\n]*|<<|>>|<[0-9A-Fa-f\s\x00]*>|\(|/?[^\x00\s()<>\[\]{}/%]+|[\[\]]")
_STRING_PART = re.compile(rb"[()]|\\(?:[0-7]{1,3}|\r\n|.)|\r\n?", re.DOTALL)
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}
# Annotation subtypes that do not change what a page shows (form widgets,
# links and pop-up notes); any other annotation marks the document.
INERT_ANNOTATIONS = ("Widget", "Link", "Popup")
UNKNOWN_SIGNER = "Unknown Signer"


def _literal_string(data: bytes, start: int) -> tuple[bytes, int]:
    """The string whose opening parenthesis ends at ``start``, and where it ends."""
    parts, done, depth = [], start, 1
    for match in _STRING_PART.finditer(data, start):
        part = match[0]
        if part in b"()":
            depth += 1 if part == b"(" else -1
            if not depth:
                return b"".join([*parts, data[done:match.start()]]), match.end()
            continue
        if part[:1] == b"\r":
            plain = b"\n"
        elif part[1:].isdigit() and part[1:2] < b"8":
            plain = bytes([int(part[1:], 8) & 0xFF])
        else:
            plain = _ESCAPES.get(part[1:], part[1:])
        parts += [data[done:match.start()], plain]
        done = match.end()
    return b"", len(data)


def _hex_string(token: bytes) -> bytes:
    digits = re.sub(rb"[^0-9A-Fa-f]", b"", token).decode()
    return bytes.fromhex(digits + "0" * (len(digits) % 2))


PDF_SCHEMA = T.StructType([
    T.StructField("encrypted", T.BooleanType()), T.StructField("object_streams", T.BooleanType()),
    T.StructField("annotations", T.ArrayType(T.StringType())),
    T.StructField("signatures", T.ArrayType(T.StructType([
        T.StructField("sig_index", T.IntegerType()), T.StructField("contents", T.BinaryType())]))),
])


def read_pdf(content: bytes) -> tuple[bool, bool, list[str], list[tuple[int, bytes]]]:
    """Whether a PDF is encrypted and has object streams, its annotation subtypes and
    its signature contents (none if it is encrypted)."""
    data, at, previous = bytes(content), 0, b""
    encrypted, object_streams, subtypes, signatures = False, False, {}, []
    open_dicts: list[dict] = [{}]
    while match := _TOKEN.search(data, at):
        token, at = match[0], match.end()
        if token[:1] == b"%":
            continue
        found = open_dicts[-1]
        if token == b"stream":
            end = data.find(b"endstream", at)
            at = len(data) if end < 0 else end
        elif token == b"endobj":
            open_dicts = [{}]
        elif token == b"<<":
            open_dicts.append({})
        elif token == b">>":
            if len(open_dicts) > 1:
                open_dicts.pop()
            kind = found.get(b"/Type")
            if b"/Contents" in found and (kind == b"/Sig" or b"/ByteRange" in found):
                signatures.append((len(signatures), found[b"/Contents"]))
            # Annotations may leave out their type, but never their rectangle.
            if b"/Subtype" in found and (kind == b"/Annot" or kind is None and b"/Rect" in found):
                subtypes[found[b"/Subtype"][1:].decode("latin-1")] = None
            object_streams |= kind == b"/ObjStm"
        elif token == b"(" or token[:1] == b"<":
            if token == b"(":
                text, at = _literal_string(data, at)
            else:
                text = _hex_string(token)
            if previous == b"/Contents":
                found[previous] = text
        elif previous in (b"/Type", b"/Subtype"):
            found[previous] = token
        elif token in (b"/ByteRange", b"/Rect"):
            found[token] = b""
        elif token == b"/Encrypt":
            encrypted = True
        previous = token
    return encrypted, object_streams, list(subtypes), [] if encrypted else signatures


parse_pdf = F.udf(read_pdf, PDF_SCHEMA, useArrow=False)


def _without_padding(contents: Column) -> Column:
    """Signature contents (hex) without the zeros that fill the reserved space.

    The header of a DER sequence tells its length, so zeros that end the signature
    itself stay.  Contents without such a header lose all zero bytes at their end.
    """
    def number(start: int, digits: Column) -> Column:
        return F.conv(F.substr(contents, F.lit(start), digits), 16, 10).cast("long")

    first = number(3, F.lit(2))
    size_bytes = first - 128
    length = (F.when(first < 128, first + 2)
              .when(size_bytes.between(1, 4), number(5, 2 * size_bytes) + size_bytes + 2))
    return F.when(contents.startswith("30") & length.isNotNull(), F.substr(contents, F.lit(1), 2 * length)).otherwise(
        F.regexp_replace(contents, "(00)+$", ""))


def harvest_pdf_signatures(files: DataFrame) -> DataFrame:
    """One row per distinct signature blob of every admitted PDF.

    Columns: ``path``, ``sig_index`` (from 0 in file order), ``blob``,
    ``blob_sha256``, ``annotations`` (real annotation subtypes in the file),
    ``object_streams`` (annotations may be hidden), ``modification_time``.
    Unsigned PDFs give no rows; encrypted PDFs are left to :func:`pdf_rejects`.
    """
    pdfs = admitted_files(files, "pdf").select("path", "modification_time", parse_pdf("content").alias("_pdf"))
    real = F.filter("_pdf.annotations", lambda s: ~s.isin(*INERT_ANNOTATIONS))
    rows = pdfs.select("path", "modification_time", F.col("_pdf.object_streams"), real.alias("annotations"),
                       F.explode("_pdf.signatures").alias("_sig"))
    rows = rows.withColumn("blob", F.unhex(_without_padding(F.hex("_sig.contents")))).filter(F.length("blob") > 0)
    rows = rows.withColumn("blob_sha256", F.sha2(F.col("blob"), 256))
    columns = F.struct("_sig.sig_index", "blob", "annotations", "object_streams", "modification_time")
    first = rows.groupBy("path", "blob_sha256").agg(F.min_by(columns, "_sig.sig_index").alias("first"))
    return first.select("path", "first.sig_index", "first.blob", "blob_sha256", "first.annotations",
                        "first.object_streams", "first.modification_time")


def pdf_rejects(files: DataFrame) -> DataFrame:
    """Admitted PDFs that cannot be read (encrypted)."""
    pdfs = admitted_files(files, "pdf").select("path", parse_pdf("content").alias("_pdf"))
    return pdfs.filter("_pdf.encrypted").select("path", F.lit("encrypted PDF").alias("reason"))


# ---- certificate fields ---------------------------------------------------------------------------

# Attribute types of X.509 names, by object identifier.
NAME_OIDS = {"2.5.4.3": "CN", "2.5.4.10": "O", "2.5.4.11": "OU", "2.5.4.6": "C",
             "1.2.840.113549.1.9.1": "E"}
# Signature algorithms, by object identifier.
ALGORITHM_OIDS = {
    "1.2.840.113549.1.1.5": "sha1WithRSAEncryption", "1.2.840.113549.1.1.11": "sha256WithRSAEncryption",
    "1.2.840.113549.1.1.12": "sha384WithRSAEncryption", "1.2.840.113549.1.1.13": "sha512WithRSAEncryption",
    "1.2.840.10045.4.3.2": "ecdsa-with-SHA256", "1.2.840.10045.4.3.3": "ecdsa-with-SHA384",
    "1.2.840.10045.4.3.4": "ecdsa-with-SHA512",
}

CERT_SCHEMA = T.StructType([
    T.StructField("decoded", T.BooleanType()),
    T.StructField("subject_cn", T.StringType()), T.StructField("subject_o", T.StringType()),
    T.StructField("subject_c", T.StringType()), T.StructField("subject_email", T.StringType()),
    T.StructField("subject_dn", T.StringType()), T.StructField("issuer_dn", T.StringType()),
    T.StructField("serial_hex", T.StringType()), T.StructField("sig_algo", T.StringType()),
    T.StructField("not_before_epoch", T.LongType()), T.StructField("not_after_epoch", T.LongType()),
])


def _tlv(buf: bytes, i: int) -> tuple[int, int, int]:
    """(tag, content start, content end) of the DER element at ``i``."""
    tag = buf[i]
    length = buf[i + 1]
    i += 2
    if length & 0x80:
        n = length & 0x7F
        length = int.from_bytes(buf[i:i + n], "big")
        i += n
    if i + length > len(buf):
        raise ValueError("truncated DER")
    return tag, i, i + length


def _children(buf: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    out, i = [], start
    while i < end:
        tag, cs, ce = _tlv(buf, i)
        out.append((tag, cs, ce))
        i = ce
    return out


def _oid(raw: bytes) -> str:
    first = raw[0]
    parts, value = [first // 40, first % 40], 0
    for b in raw[1:]:
        value = (value << 7) | (b & 0x7F)
        if not b & 0x80:
            parts.append(value)
            value = 0
    return ".".join(str(p) for p in parts)


def _name(buf: bytes, start: int, end: int) -> list[tuple[str, str]]:
    pairs = []
    for _, rs, re_ in _children(buf, start, end):
        for _, as_, ae in _children(buf, rs, re_):
            (_, os_, oe), (_, vs, ve) = _children(buf, as_, ae)[:2]
            oid = _oid(buf[os_:oe])
            pairs.append((NAME_OIDS.get(oid, oid), buf[vs:ve].decode("utf-8", "replace")))
    return pairs


def _time(buf: bytes, tag: int, start: int, end: int) -> int:
    text = buf[start:end].decode("ascii").rstrip("Z")
    fmt = "%y%m%d%H%M%S" if tag == 0x17 else "%Y%m%d%H%M%S"
    moment = dt.datetime.strptime(text[:12] if tag == 0x17 else text[:14], fmt)
    return int(moment.replace(tzinfo=dt.timezone.utc).timestamp())


def read_first_certificate(blob: bytes | None) -> dict:
    """Fields of the first certificate in a CMS SignedData blob."""
    empty = {f.name: None for f in CERT_SCHEMA.fields}
    empty["decoded"] = False
    if not blob:
        return empty
    try:
        _, s, e = _tlv(blob, 0)                                  # ContentInfo
        content = [c for c in _children(blob, s, e) if c[0] == 0xA0][0]
        _, s, e = _tlv(blob, content[1])                         # SignedData
        certs = [c for c in _children(blob, s, e) if c[0] == 0xA0]
        if not certs:
            return empty
        _, cs, ce = _children(blob, certs[0][1], certs[0][2])[0]  # first Certificate
        tbs = _children(blob, *_children(blob, cs, ce)[0][1:])
        if tbs[0][0] == 0xA0:
            tbs = tbs[1:]
        serial_raw = blob[tbs[0][1]:tbs[0][2]]
        alg = _oid(blob[_children(blob, tbs[1][1], tbs[1][2])[0][1]:_children(blob, tbs[1][1], tbs[1][2])[0][2]])
        issuer = _name(blob, tbs[2][1], tbs[2][2])
        validity = _children(blob, tbs[3][1], tbs[3][2])
        subject = _name(blob, tbs[4][1], tbs[4][2])
        sub = dict(subject)
        return {
            "decoded": True,
            "subject_cn": sub.get("CN"), "subject_o": sub.get("O"), "subject_c": sub.get("C"),
            "subject_email": sub.get("E"),
            "subject_dn": ", ".join(f"{k}={v}" for k, v in subject),
            "issuer_dn": ", ".join(f"{k}={v}" for k, v in issuer),
            "serial_hex": format(int.from_bytes(serial_raw, "big", signed=False), "X"),
            "sig_algo": ALGORITHM_OIDS.get(alg, alg),
            "not_before_epoch": _time(blob, *validity[0]),
            "not_after_epoch": _time(blob, *validity[1]),
        }
    except (ValueError, IndexError, UnicodeDecodeError):
        return empty


# Row by row: a worker holds a few blobs at a time, however many signatures its partition has.
decode_certificate = F.udf(read_first_certificate, CERT_SCHEMA, useArrow=False)


def certificate_inventory(signatures: DataFrame, as_of_wib: Column) -> DataFrame:
    """Signer, DNs, serial, algorithm, validity (WIB) and expiry per blob.

    Certificate times are UTC; they are shown as WIB wall-clock time and
    compared with ``as_of_wib``.  An undecodable blob keeps its row with
    ``decoded`` false.
    """
    c = F.col("_cert")
    decoded = signatures.withColumn("_cert", decode_certificate(F.col("blob")))

    def wib(epoch: Column) -> Column:
        return epoch_seconds_to_wall(epoch + F.lit(7 * 3600))

    signer = F.coalesce(c.subject_cn, c.subject_o, c.subject_email, F.lit(UNKNOWN_SIGNER))
    not_after = wib(c.not_after_epoch)
    expired = ntz_epoch_micros(not_after) <= ntz_epoch_micros(as_of_wib)
    return decoded.select(
        "path", "sig_index", "blob_sha256", c.decoded.alias("decoded"),
        F.when(c.decoded, signer).alias("signer"), c.subject_dn.alias("subject_dn"),
        c.issuer_dn.alias("issuer_dn"), c.serial_hex.alias("serial_number"), c.sig_algo.alias("sig_algo"),
        wib(c.not_before_epoch).alias("valid_from"), not_after.alias("valid_until"),
        F.when(c.decoded, expired).alias("is_expired"),
        F.when(c.decoded, file_fingerprint(F.lit(None).cast("string"), signer, c.subject_dn, c.serial_hex))
        .alias("fingerprint"),
        "annotations", "modification_time")


TRUST_COLUMNS = ("code", "certificate_status", "certificate_valid", "chain_status", "sig_status", "ltv_status", "ts_status",
                 "is_accredited")


def with_trust(inventory: DataFrame, whitelist: DataFrame) -> DataFrame:
    """The inventory with code and statuses per signature (first matching rule wins).

    Undecodable 1003; expired 1002 (chain verified only if accredited);
    issuer not accredited 1002; otherwise 200.
    """
    matches = enrich.accredited_matches(inventory.select(F.col("issuer_dn").alias("dn")), whitelist)
    joined = inventory.join(matches, inventory["issuer_dn"] == matches["dn"], "left")
    accredited = F.coalesce(F.size("matched") > 0, F.lit(False))
    undecodable = ~F.col("decoded")
    expired = F.coalesce(F.col("is_expired"), F.lit(False))

    def pick(a, b, c, d):
        return (F.when(undecodable, F.lit(a)).when(expired, b if isinstance(b, Column) else F.lit(b))
                .when(~accredited, F.lit(c)).otherwise(F.lit(d)))

    chain_expired = F.when(accredited, F.lit("verified")).otherwise(F.lit("not verified"))
    return joined.select(
        inventory["*"],
        pick(1003, 1002, 1002, 200).alias("code"),
        pick("Untrusted", "Expired", "Untrusted", "Certificate Not Expire").alias("certificate_status"),
        pick("Invalid", "Invalid", "Invalid", "Valid").alias("certificate_valid"),
        pick("not verified", chain_expired, "not verified", "verified").alias("chain_status"),
        pick("invalid", "verified", "verified", "verified").alias("sig_status"),
        F.when(undecodable, F.lit("Not Support LTV")).otherwise(F.lit("Support LTV")).alias("ltv_status"),
        F.when(undecodable, F.lit("N/A")).otherwise(F.lit("verified")).alias("ts_status"),
        accredited.cast("int").alias("is_accredited"),
    )


def classify_signature_trust(inventory: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Code and statuses of every PDF signature, by the rules of :func:`with_trust`."""
    return with_trust(inventory, whitelist).select("path", "sig_index", *TRUST_COLUMNS)


def _hash_status() -> Column:
    return F.when(F.size("annotations") > 0, F.lit("Invalid")).otherwise(F.lit("Valid"))


def pdf_entries(files: DataFrame, whitelist: DataFrame, as_of_wib: Column) -> DataFrame:
    """One row per signature of every admitted PDF, in the columns of parsed verifier envelopes.

    The signing time is the file's modification time, as signatures carry none that can be trusted.
    """
    judged = with_trust(certificate_inventory(harvest_pdf_signatures(files), as_of_wib), whitelist)
    unknown = F.lit("-")
    issuer = F.coalesce("issuer_dn", unknown)
    values = {
        "signer": F.coalesce("signer", F.lit(UNKNOWN_SIGNER)), "subject_dn": F.coalesce("subject_dn", unknown),
        "issuer_dn": issuer, "issuer_full_dn": issuer, "serial_number": F.coalesce("serial_number", unknown), "sig_algo": F.col("sig_algo"),
        "validity": F.concat(F.lit("From "), wall_clock_text("valid_from"), F.lit(" To "), wall_clock_text("valid_until")),
        "ltv": F.col("ltv_status"), "hash_text": _hash_status(), "signature": F.col("sig_status"), "ts_signature": F.col("ts_status"),
        "chain": F.col("chain_status"), "cert_status": F.col("certificate_status"), "supplied_fingerprint": F.col("fingerprint"),
    }
    return judged.select(
        "path", F.col("sig_index").cast("int").alias("pos"), F.lit(False).alias("failed"), F.col("code").cast("int").alias("code"),
        instant_epoch_ms("modification_time").alias("event_ms"),
        *[values.get(name, F.lit(None)).cast("string").alias(name) for name in ENTRY_ALIASES],
        "modification_time", F.col("blob_sha256").alias("content_hash"))


def flag_annotated_documents(signatures: DataFrame) -> DataFrame:
    """Hash status per signature: ``Invalid`` when its PDF has a real annotation.

    ``annotation_check`` is ``unknown`` for files whose compressed object
    streams may hide annotations.
    """
    return signatures.select(
        "path", "sig_index", _hash_status().alias("hash_status"),
        F.when(F.size("annotations") > 0, F.lit("annotated")).when(F.col("object_streams"), F.lit("unknown"))
        .otherwise(F.lit("clean")).alias("annotation_check"))


def pdf_document_ids(signatures: DataFrame, load_ms: Column) -> DataFrame:
    """Document ID of every signed PDF, from its path and load time."""
    return signatures.select("path", file_document_id(F.col("path"), load_ms).alias("doc_id")).distinct()
