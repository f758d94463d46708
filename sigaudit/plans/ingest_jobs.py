"""Runnable ingestion and enrichment jobs over the tables in ``data_dir``.

``staged_files`` is a listing of the staging folder (as Spark's ``binaryFile``
source gives it), ``staged_pdfs`` lists further PDF files of that folder and
``gateway_requests`` holds request bodies; these jobs
show, column by column, what the loaders derive from them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sigaudit.functions.timecols import ntz_literal
from sigaudit.operators import enrich, pdf_corpus, records, verifier
from sigaudit.plans import defaults as D
from sigaudit.session import scratch_path
from sigaudit.sources import gateway, staging
from sigaudit.sources.tables import read_table, read_tables


def as_of_epoch_ms() -> int:
    moment = dt.datetime.fromisoformat(D.AS_OF_UTC).replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp() * 1000)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.parse_envelopes(read_table(spark, data_dir, "staged_files"))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return gateway.parse_gateway_requests(read_table(spark, data_dir, "gateway_requests"))


def scan_staging_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.scan_staging(read_table(spark, data_dir, "staged_files"))


def read_envelopes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope rows; unreadable files are recorded in a rejects table under
    the checkpoint root."""
    return staging.read_envelopes(read_table(spark, data_dir, "staged_files"),
                                  rejects_path=scratch_path(spark, "envelope-rejects"))


def read_record_dump_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signature entries of all staged envelopes as one record table."""
    entries = staging.envelope_records(read_table(spark, data_dir, "staged_files"))
    return records.read_record_dump(entries, "record", ("path", "pos"))


def envelope_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.envelope_rejects(read_table(spark, data_dir, "staged_files"))


def certificate_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.certificate_validity(_entries(spark, data_dir), ntz_literal(D.AS_OF_WIB))


def assign_identities_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.assign_identities(_entries(spark, data_dir), as_of_epoch_ms())


def derive_verification_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.derive_verification_status(_entries(spark, data_dir))


def split_distinguished_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.split_distinguished_names(read_table(spark, data_dir, "dim_issuer"))


def match_accredited_issuers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.match_accredited_issuers(read_table(spark, data_dir, "dim_issuer"),
                                           read_table(spark, data_dir, "provider_whitelist"))


def read_gateway_requests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests; rejected ones are recorded with their reason in a
    rejects table under the checkpoint root."""
    return gateway.read_gateway_requests(read_table(spark, data_dir, "gateway_requests"),
                                         rejects_path=scratch_path(spark, "gateway-rejects"))


def gateway_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return gateway.gateway_rejects(read_table(spark, data_dir, "gateway_requests"))


def resolve_fingerprints_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.resolve_fingerprints(_requests(spark, data_dir))


def localize_event_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.localize_event_time(_requests(spark, data_dir))


def derive_gateway_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.derive_gateway_status(_requests(spark, data_dir))


def sanitize_reasons_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.sanitize_reasons(_requests(spark, data_dir))


def document_ltv_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.document_ltv_rollup(_requests(spark, data_dir))


def verification_report_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verifier's response for every admitted staged file."""
    return verifier.verification_report(staged_listing(spark, data_dir), read_table(spark, data_dir, "provider_whitelist"),
                                        ntz_literal(D.AS_OF_WIB), as_of_epoch_ms())


def validity_at_signing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged signature with the end of its certificate, seen from the time of signing."""
    return verifier.validity_at_signing(staged_listing(spark, data_dir), read_table(spark, data_dir, "provider_whitelist"),
                                        ntz_literal(D.AS_OF_WIB))


def staged_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole staging folder, which two tables list."""
    files, pdfs = read_tables(spark, data_dir, "staged_files", "staged_pdfs")
    return files.unionByName(pdfs)


def _signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return pdf_corpus.harvest_pdf_signatures(staged_listing(spark, data_dir))


def harvest_pdf_signatures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct signature blobs of the staged PDFs."""
    return _signatures(spark, data_dir)


def certificate_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pdf_corpus.certificate_inventory(_signatures(spark, data_dir), ntz_literal(D.AS_OF_WIB))


def classify_signature_trust_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inventory = pdf_corpus.certificate_inventory(_signatures(spark, data_dir), ntz_literal(D.AS_OF_WIB))
    return pdf_corpus.classify_signature_trust(inventory, read_table(spark, data_dir, "provider_whitelist"))


def flag_annotated_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pdf_corpus.flag_annotated_documents(_signatures(spark, data_dir))
