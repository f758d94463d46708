"""Verifier responses: one envelope per admitted staged file.

A readable file answers ``200``/``Success`` with its entries (canonical field
names, in entry order) as a JSON array; an unreadable file, an encrypted PDF, an envelope whose
entry codes are not integers, or an unsupported extension answers
``500``/``Failed`` with the reason and no entries.  A signed PDF answers with one entry per
signature, an unsigned one with none.  The clock is a parameter so reruns repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sigaudit.functions.timecols import epoch_ms_to_wib
from sigaudit.functions.validity import clean_validity_text, validity_end
from sigaudit.operators import loaders, pdf_corpus
from sigaudit.sources import staging

ENTRY_FIELDS = ("code", "signer", "subject_dn", "issuer_dn", "issuer_full_dn", "serial_number", "sig_algo",
                "validity", "ltv", "hash_text", "signature", "ts_signature", "chain", "cert_status", "tsa_info",
                "error_message", "reason", "location", "local_timestamp", "supplied_fingerprint")


def verification_report(files: DataFrame, whitelist: DataFrame, as_of_wib: Column, now_ms: int) -> DataFrame:
    admitted = staging.scan_staging(files).select("path", "file_name", "kind").distinct()
    entry = F.when(F.col("pos").isNotNull(), F.struct("pos", *ENTRY_FIELDS))
    # JSON files are parsed once: their entries and the reason against them come from the same rows.
    parsed = staging.parse_json_files(files).withColumn("_reason", loaders.reject_reason())
    signed = pdf_corpus.pdf_entries(files, whitelist, as_of_wib).withColumn("_reason", F.lit(None).cast("string"))
    locked = pdf_corpus.pdf_rejects(files).select("path", F.col("reason").alias("_reason"))
    per_file = parsed.unionByName(signed).unionByName(locked, allowMissingColumns=True).groupBy("path").agg(
        F.array_sort(F.collect_set(entry)).alias("_entries"), F.max("_reason").alias("_reason"))
    joined = admitted.join(per_file, "path", "left")
    ext = F.substring_index(F.col("file_name"), ".", -1)
    reason = (F.when(F.col("kind") == "reject", F.concat(F.lit("unsupported file extension ."), ext))
              .otherwise(F.col("_reason")))
    ok = reason.isNull()
    entry_type = per_file.schema["_entries"].dataType.elementType
    no_entries = F.array().cast(ArrayType(StructType([f for f in entry_type.fields if f.name != "pos"])))
    data = F.coalesce(F.when(ok, F.transform(F.col("_entries"), lambda e: e.dropFields("pos"))), no_entries)
    return joined.select(
        "path",
        F.when(ok, F.lit(200)).otherwise(F.lit(500)).alias("code"),
        F.lit(now_ms).cast("bigint").alias("timestamp"),
        F.when(ok, F.lit("Success")).otherwise(F.lit("Failed")).alias("message"),
        F.coalesce(reason, F.lit("")).alias("reason"),
        ok.alias("success"),
        F.size(data).cast("int").alias("n_entries"),
        F.to_json(data).alias("data"),
    )


def validity_at_signing(files: DataFrame, whitelist: DataFrame, as_of_wib: Column) -> DataFrame:
    """Whether each signature's certificate had run out when the document was signed, or only since.

    One row per signature of every readable staged file.  The signing time is the envelope's
    timestamp, or the modification time of a PDF, in WIB and whole seconds.  Where that or the end
    of validity is missing or unreadable, the verdict is ``UNKNOWN``.
    """
    signatures = loaders.file_entries(files, whitelist, as_of_wib).filter(~F.col("failed"))
    timed = signatures.select("path", "pos", epoch_ms_to_wib("event_ms").alias("signing_time"),
                              clean_validity_text(F.col("validity")).alias("_end_text"))
    timed = timed.select("path", "pos", "signing_time", validity_end(F.col("_end_text"), cleaned=True).alias("valid_until"))
    signed, until = F.col("signing_time"), F.col("valid_until")
    return timed.withColumn("verdict", F.when(signed.isNull() | until.isNull(), F.lit("UNKNOWN"))
                            .when(until < signed, F.lit("EXPIRED_AT_SIGNING"))
                            .when(until < as_of_wib, F.lit("EXPIRED_SINCE")).otherwise(F.lit("VALID")))
