"""Runnable warehouse jobs: open, load from both inputs, audit.

Loads never write into ``data_dir`` and never copy it: a warehouse stands on the star tables
found there and keeps what it adds in a folder of its own.  A job opens a new one under the
session's checkpoint root unless it is given a ``root``; with the same root, a later run
loads only what is new.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigaudit.functions.timecols import ntz_literal
from sigaudit.operators import loaders, repair, reports
from sigaudit.plans import defaults as D
from sigaudit.plans.ingest_jobs import as_of_epoch_ms, staged_listing
from sigaudit.session import scratch_path
from sigaudit.sources import gateway, staging
from sigaudit.sources.tables import read_table, table_path
from sigaudit.sources.versions import mark_complete, newest_version, next_version
from sigaudit.sources.warehouse import SCHEMAS, STAR_TABLES, Warehouse, open_warehouse, path_exists


def warehouse_on(spark: SparkSession, data_dir: str, root: str | None = None) -> Warehouse:
    return open_warehouse(spark, root or scratch_path(spark, "warehouse"), base=data_dir)


def open_warehouse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open a warehouse on the tables of ``data_dir``; one row per table with its size."""
    wh = warehouse_on(spark, data_dir)
    counts = [wh.read(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows") for name in SCHEMAS]
    return reduce(DataFrame.unionByName, counts)


def _signature_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.signature_batch(staged_listing(spark, data_dir),
                                   read_table(spark, data_dir, "provider_whitelist"),
                                   ntz_literal(D.AS_OF_WIB), as_of_epoch_ms(), D.TENANT_NAME)


def _document_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.document_batch(read_table(spark, data_dir, "gateway_requests"))


def load_signature_facts_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every staged envelope and signed PDF; returns the facts added."""
    return loaders.load_signature_facts(staged_listing(spark, data_dir), warehouse_on(spark, data_dir, root),
                                        ntz_literal(D.AS_OF_WIB), as_of_epoch_ms(), D.TENANT_NAME)


def load_document_facts_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every gateway request; returns the facts added."""
    return loaders.load_document_facts(read_table(spark, data_dir, "gateway_requests"), warehouse_on(spark, data_dir, root))


def load_dim_signer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """New signer rows from both inputs, the first arrival of a fingerprint winning."""
    batch = _signature_batch(spark, data_dir).unionByName(_document_batch(spark, data_dir))
    stored = (read_table(spark, data_dir, "dim_signer") if path_exists(spark, table_path(data_dir, "dim_signer"))
              else spark.createDataFrame([], SCHEMAS["dim_signer"]))
    return loaders.new_signers(batch, stored)


def load_dim_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity rows for every fact the two inputs would add."""
    batch = _signature_batch(spark, data_dir).unionByName(_document_batch(spark, data_dir))
    fresh = batch.join(read_table(spark, data_dir, "fact_verifications").select("verification_id"),
                       "verification_id", "left_anti")
    return loaders.integrity_rows(fresh)


def load_dim_issuer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = staging.parse_envelopes(read_table(spark, data_dir, "staged_files"))
    return loaders.issuer_rows_from_envelopes(entries, read_table(spark, data_dir, "dim_issuer"),
                                              read_table(spark, data_dir, "provider_whitelist"))


def load_dim_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = read_table(spark, data_dir, "fact_verifications")
    if path_exists(spark, table_path(data_dir, "dim_date")):
        return loaders.new_dates(facts, read_table(spark, data_dir, "dim_date"))
    return loaders.dates_of(facts)


def load_dim_corporate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = gateway.parse_gateway_requests(read_table(spark, data_dir, "gateway_requests"))
    return loaders.company_rows_from_requests(requests, read_table(spark, data_dir, "dim_corporate"))


def audit_warehouse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {name: (read_table(spark, data_dir, name) if path_exists(spark, table_path(data_dir, name)) else None)
              for name in STAR_TABLES}
    return loaders.audit_warehouse(spark, tables)


def remove_reloaded_facts_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the fact and integrity tables without repeated loads; returns the facts that stay.

    The repaired tables go to a new warehouse at ``root``; the given ones are only read.
    """
    repaired = Warehouse(spark, root or scratch_path(spark, "repaired-warehouse"))
    fact, integrity = read_table(spark, data_dir, "fact_verifications"), read_table(spark, data_dir, "dim_integrity")
    repaired.create("fact_verifications", repair.first_loads(fact).drop("copies"))
    kept = repaired.added("fact_verifications")
    repaired.create("dim_integrity", repair.evidence_still_used(integrity, fact, kept))
    narrow = fact.select("verification_id", "integrity_key", "ingested_at", "grain", "doc_id", "signer_key", "issuer_key",
                         "signing_time", "arrival")
    return repair.first_loads(narrow).select("verification_id", "integrity_key", "copies")


def rebuild_warehouse_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the whole warehouse anew from all inputs; returns its daily trust per source.

    The new warehouse is a version of its own under ``root`` and counts once it is loaded and audited:
    a rebuild that fails leaves the version before it in use.
    """
    root = root or scratch_path(spark, "warehouse-versions")
    files, requests = staged_listing(spark, data_dir), read_table(spark, data_dir, "gateway_requests")
    wh = open_warehouse(spark, next_version(spark, root))
    wh.append("provider_whitelist", read_table(spark, data_dir, "provider_whitelist"))
    loaders.load_signature_facts(files, wh, ntz_literal(D.AS_OF_WIB), as_of_epoch_ms(), D.TENANT_NAME)
    loaders.load_document_facts(requests, wh)
    # Only what gave no fact can have been rejected, so nothing else is parsed again.
    loaded = wh.added("fact_verifications").select(F.col("arrival.source_id").alias("source_id"))
    for rows, source_id, rejects_of, name in (
            (files, loaders.file_source_id(), loaders.file_rejects, "rejected_files"),
            (requests, loaders.request_source_id(), loaders.gateway_rejects, "rejected_requests")):
        rest = rows.withColumn("source_id", source_id).join(loaded, "source_id", "left_anti").drop("source_id")
        rejects_of(rest).write.parquet(wh.path(name))
    loaders.check_audit(loaders.audit_warehouse(spark, {name: wh.added(name) for name in STAR_TABLES}))
    mark_complete(spark, wh.root)
    current = open_warehouse(spark, newest_version(spark, root))
    return reports.daily_trust(current.added("fact_verifications"))
