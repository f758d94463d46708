"""Enrichment of signature entries and gateway requests, as whole-table jobs.

Each function adds columns to a DataFrame of entries or requests with native
expressions only; nothing runs row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigaudit.functions import dn
from sigaudit.functions import variant as V
from sigaudit.functions.identity import (file_document_id, file_fingerprint, normalized_fingerprint,
                                         sha1_upper)
from sigaudit.functions.text import regex_trim
from sigaudit.functions.timecols import epoch_ms_to_wib, wall_clock_digits
from sigaudit.functions.validity import clean_validity_text, validity_columns

# File-path defaults for absent signer fields.
NO_SIGNER = "No Signer Found"
NO_SUBJECT = "N/A"
NO_SERIAL = "-"
DEFAULT_ALGORITHM = "RSA/SHA256"
NO_LTV = "Not Support LTV"


# ---- accreditation -------------------------------------------------------------------------------

def accredited_matches(names: DataFrame, whitelist: DataFrame, dn_col: str = "dn") -> DataFrame:
    """Whitelisted provider names contained in each distinct DN (upper case).

    Substring containment is turned into an equi-join: every distinct DN is
    cut into its substrings no longer than the longest active provider name,
    and those are joined to the names.  The work grows with the number of
    distinct DNs (not with the facts), and no pairs of DN and name are
    enumerated.  Returns ``dn_col`` and ``matched`` (sorted, distinct) for
    the DNs with at least one match; callers left-join and treat a missing
    row as no match, so the input is read once.
    """
    active = (whitelist.filter(F.col("is_active") == 1)
              .select(F.upper(F.col("psre_name")).alias("_name"))
              .filter(F.length("_name") > 0).distinct())
    longest = active.select(F.max(F.length("_name"))).scalar()
    distinct_dns = names.select(F.col(dn_col)).filter(F.col(dn_col).isNotNull()).distinct()
    upper = F.upper(F.col(dn_col))
    starts = distinct_dns.select(dn_col, F.explode(F.sequence(F.lit(1), F.length(upper))).alias("_pos"))
    upper_s = F.upper(F.col(dn_col))
    pieces = starts.select(
        dn_col, F.explode(F.sequence(F.lit(1), F.least(F.length(upper_s) - F.col("_pos") + 1, longest)))
        .alias("_len"), "_pos")
    pieces = pieces.select(dn_col, F.substring(F.upper(F.col(dn_col)), F.col("_pos"), F.col("_len")).alias("_piece"))
    hits = pieces.join(active, F.col("_piece") == F.col("_name"), "inner").select(dn_col, "_name").distinct()
    return hits.groupBy(dn_col).agg(F.array_sort(F.collect_set("_name")).alias("matched"))


def match_accredited_issuers(issuers: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Each issuer with ``accredited`` (0/1) and the matching provider names."""
    matches = accredited_matches(issuers.select(F.col("full_distinguished_name").alias("dn")), whitelist)
    joined = issuers.join(matches, issuers["full_distinguished_name"] == matches["dn"], "left")
    matched = F.coalesce(F.col("matched"), F.array().cast("array<string>"))
    return joined.select("issuer_key", (F.size(matched) > 0).cast("int").alias("accredited"),
                         matched.alias("matched"))


# ---- distinguished names -------------------------------------------------------------------------

def split_distinguished_names(issuers: DataFrame) -> DataFrame:
    d = F.col("full_distinguished_name")
    return issuers.select(
        "issuer_key",
        dn.file_rule(d, "CN").alias("cn_file"), dn.file_rule(d, "O").alias("o_file"),
        dn.file_rule(d, "C").alias("c_file"),
        dn.gateway_rule(d, "CN").alias("cn_gateway"), dn.gateway_rule(d, "O").alias("o_gateway"),
        dn.gateway_rule(d, "C").alias("c_gateway"))


# ---- envelope entries (file path) ---------------------------------------------------------------

def certificate_validity(entries: DataFrame, as_of: Column) -> DataFrame:
    cleaned = entries.filter(~F.col("failed")).withColumn("_end_text", clean_validity_text(F.col("validity")))
    days, expired, parsed = validity_columns(F.col("_end_text"), as_of, cleaned=True)
    return cleaned.select(
        "path", "pos", days.alias("validity_days"), expired.alias("is_expired"), parsed.alias("parsed"))


def with_entry_defaults(entries: DataFrame) -> DataFrame:
    return entries.withColumn("signer_name", F.coalesce(F.col("signer"), F.lit(NO_SIGNER))) \
        .withColumn("subject_or_default", F.coalesce(F.col("subject_dn"), F.lit(NO_SUBJECT))) \
        .withColumn("serial_or_default", F.coalesce(F.col("serial_number"), F.lit(NO_SERIAL)))


def assign_identities(entries: DataFrame, as_of_epoch_ms: int) -> DataFrame:
    """Signer fingerprint and document ID by the file path's hashing rule."""
    e = with_entry_defaults(entries)
    fp = file_fingerprint(F.col("supplied_fingerprint"), F.col("signer_name"),
                          F.col("subject_or_default"), F.col("serial_or_default"))
    ms = F.coalesce(F.col("event_ms"), F.lit(as_of_epoch_ms).cast("bigint"))
    return e.select("path", "pos", fp.alias("fingerprint"), file_document_id(F.col("path"), ms).alias("doc_id"))


def verification_status_columns() -> dict[str, Column]:
    failed = F.col("failed")
    trusted = ((F.col("code") == 200) & ~failed).cast("int")
    trusted = F.coalesce(trusted, F.lit(0))
    status_type = (F.when(trusted == 1, F.lit("Trusted")).when(F.col("code") == 1001, F.lit("Unsigned"))
                   .otherwise(F.lit("Not Trusted")))
    return {
        "is_trusted": trusted,
        "status_type": status_type,
        "ltv_status": F.coalesce(F.col("ltv"), F.lit(NO_LTV)),
        "hash_status": F.coalesce(F.col("hash_text"), F.lit("N/A")),
        "sig_status": F.coalesce(F.col("signature"), F.lit("N/A")),
        "chain_status": F.coalesce(F.col("chain"), F.lit("N/A")),
    }


def derive_verification_status(entries: DataFrame) -> DataFrame:
    cols = verification_status_columns()
    return entries.select("path", "pos", *[c.alias(n) for n, c in cols.items()])


# ---- gateway requests ------------------------------------------------------------------------------

FINGERPRINT_KEYS = ("SHA-1 Fingerprint", "sha1", "Fingerprint", "fingerprint")
CERTIFICATE_KEYS = ("RawCertificate", "Certificate", "hex_certificate")
SERIAL_KEYS = ("Serial Number", "serialNumber")
SELF_SIGNED_MARK = "Self-Signed"
REASON_KEYS = ("Reason ", "Reason", "reason", "Alasan")
ERROR_KEYS = ("Error Message", "error")


def fingerprint_columns(sig: Column, request_id: Column) -> tuple[Column, Column]:
    """(fingerprint, source) for a gateway signature."""
    supplied = normalized_fingerprint(V.first_text(sig, *FINGERPRINT_KEYS))
    cert_text = V.first_text(sig, *CERTIFICATE_KEYS)
    cert_bytes = F.when(cert_text != SELF_SIGNED_MARK, F.try_to_binary(cert_text, F.lit("base64")))
    from_cert = F.upper(F.sha1(cert_bytes))
    serial = V.first_text(sig, *SERIAL_KEYS)
    from_serial = sha1_upper(serial)
    from_request = sha1_upper(request_id.cast("string"))
    fingerprint = F.coalesce(supplied, from_cert, from_serial, from_request)
    source = (F.when(supplied.isNotNull(), F.lit("supplied")).when(from_cert.isNotNull(), F.lit("certificate"))
              .when(from_serial.isNotNull(), F.lit("serial")).otherwise(F.lit("request")))
    return fingerprint, source


def resolve_fingerprints(requests: DataFrame) -> DataFrame:
    fp, source = fingerprint_columns(F.col("first_sig"), F.col("request_id"))
    return requests.select("request_id", fp.alias("fingerprint"), source.alias("source"))


def time_columns(ts_ms: Column) -> dict[str, Column]:
    wib = epoch_ms_to_wib(ts_ms)
    return {
        "wib_time": wib,
        "wib_date": F.to_date(wib),
        "wib_hour": F.hour(wib).cast("int"),
        "stamp": wall_clock_digits(wib),
        "date_key": F.substring(wall_clock_digits(wib), 1, 10).cast("bigint"),
    }


def localize_event_time(requests: DataFrame) -> DataFrame:
    cols = time_columns(F.col("ts_ms"))
    return requests.select("request_id", *[c.alias(n) for n, c in cols.items()])


def gateway_status_columns() -> dict[str, Column]:
    sig = F.col("first_sig")
    name = F.col("file_name")
    usable_name = name.isNotNull() & (name != "") & ~name.contains("T")
    stamp = time_columns(F.col("ts_ms"))["stamp"]
    doc_id = F.when(usable_name, name).otherwise(F.concat(F.lit("DOC-"), stamp))
    trusted = F.coalesce(F.col("status").contains("ideal").cast("int"), F.lit(0))
    hash_true = ((V.json_type(sig, "File hash Validation") == "BOOLEAN")
                 & F.coalesce(V.field(sig, "File hash Validation", "boolean"), F.lit(False)))
    hash_status = F.when((trusted == 1) | F.coalesce(hash_true, F.lit(False)), F.lit("File hash Valid")) \
        .otherwise(F.lit("Hash Invalid"))
    tsa = F.when(F.coalesce(V.field(sig, "timestamp signature") == "verified", F.lit(False)),
                 F.lit("eSign Timestamp Service")).otherwise(F.lit("Not Provided"))
    return {"doc_id": doc_id, "is_trusted": trusted.cast("int"), "hash_status": hash_status, "tsa_status": tsa}


def derive_gateway_status(requests: DataFrame) -> DataFrame:
    cols = gateway_status_columns()
    return requests.filter(F.col("status").isNotNull()).select(
        "request_id", *[c.alias(n) for n, c in cols.items()])


def reason_columns() -> dict[str, Column]:
    sig = F.col("first_sig")
    raw_reason = regex_trim(V.first_text(sig, *REASON_KEYS))
    reason = F.when(raw_reason.isNull() | (raw_reason == ""), F.lit("N/A")).otherwise(raw_reason)
    problem = F.col("status").isNotNull() & ~F.col("status").contains("ideal")
    error = regex_trim(F.coalesce(V.first_text(sig, *ERROR_KEYS), F.lit("Validation Warning")))
    error_text = F.when(problem, error).otherwise(F.lit("No Error Detected"))
    return {"reason": reason, "error_text": error_text}


def sanitize_reasons(requests: DataFrame) -> DataFrame:
    cols = reason_columns()
    return requests.select("request_id", *[c.alias(n) for n, c in cols.items()])


# Sentences of the document roll-up; risk scoring matches on their words.
ROLLUP_SELF_SIGNED = "Untrusted Self-Signed Certificate detected."
ROLLUP_TECHNICAL = "Technical LTV Issues detected."
ROLLUP_ALL_GOOD = "All signatures support LTV."
LTV_NOT_SUPPORTED = "LTV Not Supported"
LTV_SUPPORTED = "Support LTV"


def rollup_columns() -> dict[str, Column]:
    sigs = F.col("sigs")

    def self_signed(s: Column) -> Column:
        return F.coalesce(V.field(s, "Certificate") == SELF_SIGNED_MARK, F.lit(False))

    def ltv_issue(s: Column) -> Column:
        ltv = F.coalesce(V.field(s, "LTV"), F.lit(""))
        return ltv.contains("Not") | ~ltv.contains("Support") | self_signed(s)

    any_self = F.exists(sigs, self_signed)
    any_issue = F.exists(sigs, ltv_issue)
    n = F.size(sigs)
    sentence = (F.when(any_self, F.lit(ROLLUP_SELF_SIGNED)).when(any_issue, F.lit(ROLLUP_TECHNICAL))
                .otherwise(F.lit(ROLLUP_ALL_GOOD)))
    return {
        "n_signatures": n.cast("int"),
        "any_self_signed": any_self,
        "any_ltv_issue": any_issue,
        "ltv_status": F.when(any_issue, F.lit(LTV_NOT_SUPPORTED)).otherwise(F.lit(LTV_SUPPORTED)),
        "reason": F.concat(F.lit("Found "), n.cast("string"), F.lit(" signatures. "), sentence),
    }


def document_ltv_rollup(requests: DataFrame) -> DataFrame:
    """Per request: signature count, flags, LTV status and reason sentence.

    The signatures of a request travel in one array, so the roll-up is array
    expressions on each row: no shuffle.
    """
    cols = rollup_columns()
    return requests.select("request_id", *[c.alias(n) for n, c in cols.items()])
