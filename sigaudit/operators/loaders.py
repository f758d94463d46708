"""Loading verifications into the star schema, from both inputs.

* File path: staged verifier envelopes and signed PDFs give one fact per signature.
* Gateway path: request bodies give one fact per document (first signature
  plus a roll-up of all of them).

Both build a *batch*: one row per fact with every dimension attribute on
it.  :func:`load_batch` then appends, in order, new dimension rows (the first
arrival of a key wins; stored rows never change), integrity rows and facts.

A ledger holds every file and request that was loaded, with a hash of its content.  What it
lists is not even parsed again, so loading the same input twice adds nothing and never
reads the stored facts.  Only a load that broke off, which the ledger shows as begun but not
finished, is compared with the facts that it left.  Keys are SHA-1 of natural keys and
verification IDs hash the source, its content and the entry position.  The batch is
written once before loading: all tables are made from the same rows, and each reads only its columns.

Hot keys (one company or issuer holding a large share of rows) only ever
appear on the probe side of joins against small dimension tables or inside
grouped aggregates with map-side combine, so no single task receives them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigaudit.functions import dn
from sigaudit.functions import variant as V
from sigaudit.functions.identity import file_document_id, file_fingerprint, sha1_upper, stable_key
from sigaudit.functions.timecols import epoch_ms_to_wib, instant_epoch_micros, wall_clock_digits, wall_clock_text
from sigaudit.functions.validity import clean_validity_text, validity_columns
from sigaudit.operators import enrich, pdf_corpus
from sigaudit.session import written_once
from sigaudit.sources import gateway as gateway_src
from sigaudit.sources import staging
from sigaudit.sources.warehouse import SCHEMAS, Warehouse

DEFAULT_LOCATION = "Indonesia"
SELF_SIGNED_ISSUER = "Internal/Private CA"
GATEWAY_INTEGRITY_DESC = "Aggregated Doc Check"
GATEWAY_VALIDITY_DAYS = 365
GATEWAY_SIG_STATUS = "verified"
GATEWAY_CHAIN_STATUS = "Verified"


def _utc_wall(instant: Column) -> Column:
    """A ``TIMESTAMP`` instant as UTC wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", instant_epoch_micros(instant), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def _wib_text(wib: Column) -> Column:
    return wall_clock_text(wib)


def date_columns(wib: Column) -> dict[str, Column]:
    return {
        "date_key": F.substring(wall_clock_digits(wib), 1, 10).cast("bigint"),
        "full_date": F.to_date(wib),
        "month_name": F.date_format(F.to_date(wib), "MMMM"),
        "year": F.year(wib).cast("int"),
        "day": F.dayofmonth(wib).cast("int"),
        "hour": F.hour(wib).cast("int"),
    }


def with_accreditation(issuers: DataFrame, whitelist: DataFrame, dn_col: str = "issuer_dn_key") -> DataFrame:
    matches = enrich.accredited_matches(issuers.select(F.col(dn_col).alias("dn")), whitelist)
    return issuers.join(matches, issuers[dn_col] == matches["dn"], "left").withColumn(
        "is_accredited", F.coalesce((F.size("matched") > 0).cast("int"), F.lit(0))).drop("dn", "matched")


# ---- file path -------------------------------------------------------------------------------------

UNREADABLE, BAD_CODE = "not a single valid JSON object", "status code missing or not an integer"


def reject_reason() -> Column:
    """Why the file of a parsed JSON row is not loaded: a file loads wholly or not at all."""
    return F.when(F.col("pos").isNull(), F.lit(UNREADABLE)).when(F.col("code").isNull(), F.lit(BAD_CODE))


def file_rejects(files: DataFrame) -> DataFrame:
    """Files that are not loaded (``path``, ``reason``): unreadable ones, encrypted PDFs, and
    envelopes with an entry whose code is missing or not an integer."""
    rejected = staging.parse_json_files(files).groupBy("path").agg(F.max(reject_reason()).alias("reason")).filter("reason IS NOT NULL")
    return rejected.unionByName(pdf_corpus.pdf_rejects(files))


def file_entries(files: DataFrame, whitelist: DataFrame, as_of_wib: Column) -> DataFrame:
    """The signatures of every loadable staged file, JSON or PDF.  Each file is parsed once."""
    one_file = Window.partitionBy("path")
    parsed = staging.parse_json_files(files).withColumn("_reason", F.max(reject_reason()).over(one_file))
    return parsed.filter(F.col("_reason").isNull()).drop("_reason").unionByName(pdf_corpus.pdf_entries(files, whitelist, as_of_wib))


def file_source_id() -> Column:
    return F.regexp_replace(F.col("path"), "^file:", "")


def signature_batch(files: DataFrame, whitelist: DataFrame, as_of_wib: Column, as_of_ms: int,
                    tenant_name: str) -> DataFrame:
    """One row per signature of every loadable staged file."""
    entries = file_entries(files, whitelist, as_of_wib)
    e = enrich.with_entry_defaults(entries).withColumn("_end_text", clean_validity_text(F.col("validity")))
    source_id = file_source_id()
    ms = F.coalesce(F.col("event_ms"), F.lit(as_of_ms).cast("bigint"))
    wib = epoch_ms_to_wib(ms)
    days, expired, _ = validity_columns(F.col("_end_text"), as_of_wib, cleaned=True)
    status = enrich.verification_status_columns()
    issuer_dn = F.coalesce(F.col("issuer_dn"), F.lit("None"))
    subject = F.col("subject_or_default")
    verification_id = stable_key(source_id, F.col("content_hash"), F.col("pos"))
    return e.select(
        verification_id.alias("verification_id"),
        file_document_id(F.col("path"), ms).alias("doc_id"),
        # signer
        file_fingerprint(F.col("supplied_fingerprint"), F.col("signer_name"), subject,
                         F.col("serial_or_default")).alias("fingerprint"),
        F.col("signer_name").alias("signer_name"), F.col("serial_or_default").alias("signer_serial"),
        dn.file_rule(F.col("subject_dn"), "O").alias("signer_org"),
        dn.file_rule(F.col("subject_dn"), "C").alias("signer_country"),
        subject.alias("subject_dn_value"),
        # issuer
        issuer_dn.alias("issuer_dn_key"),
        dn.file_rule(issuer_dn, "CN").alias("issuer_cn"), dn.file_rule(issuer_dn, "O").alias("issuer_o"),
        dn.file_rule(issuer_dn, "C").alias("issuer_c"),
        F.coalesce(F.col("sig_algo"), F.lit(enrich.DEFAULT_ALGORITHM)).alias("issuer_algo"),
        # company: the tenant that runs this loader
        F.lit(tenant_name).alias("corpo_name"),
        # integrity evidence
        F.col("code").alias("status_code"), status["status_type"].alias("status_type"),
        status["hash_status"].alias("integrity_desc"),
        F.coalesce(F.col("error_message"), F.lit("")).alias("error_message"),
        F.coalesce(F.col("reason"), F.lit("")).alias("reason"),
        F.coalesce(F.col("location"), F.lit(DEFAULT_LOCATION)).alias("location"),
        F.coalesce(F.col("local_timestamp"), _wib_text(wib)).alias("local_timestamp"),
        # fact
        status["is_trusted"].alias("is_trusted"), expired.alias("is_expired"), days.alias("validity_days"),
        status["ltv_status"].alias("ltv_status"),
        F.coalesce(F.col("ts_signature"), F.col("tsa_info"), F.lit("N/A")).alias("tsa_status"),
        status["hash_status"].alias("hash_status"), status["sig_status"].alias("sig_status"),
        status["chain_status"].alias("chain_status"),
        wib.alias("signing_time"), wib.alias("ingested_at"), F.to_date(wib).alias("signing_date"),
        F.lit("signature").alias("grain"),
        F.struct(_utc_wall(F.col("modification_time")).alias("source_time"), source_id.alias("source_id"),
                 F.col("pos").alias("pos")).alias("arrival"),
    )


# ---- gateway path ----------------------------------------------------------------------------------

def gateway_rejects(requests: DataFrame) -> DataFrame:
    """Unreadable requests, empty signature lists and requests without status."""
    parsed = gateway_src.gateway_rejects(requests)
    no_status = (gateway_src.parse_gateway_requests(requests).filter(F.col("status").isNull())
                 .select("request_id", F.lit("status missing").alias("reason")))
    return parsed.unionByName(no_status)


def request_source_id() -> Column:
    return F.concat(F.lit("request:"), F.col("request_id").cast("string"))


def document_batch(requests: DataFrame) -> DataFrame:
    """One row per accepted gateway request (a per-document fact)."""
    accepted = gateway_src.parse_gateway_requests(requests).filter(F.col("status").isNotNull())
    sig = F.col("first_sig")
    times = enrich.time_columns(F.col("ts_ms"))
    wib = times["wib_time"]
    status = enrich.gateway_status_columns()
    rollup = enrich.rollup_columns()
    fingerprint, _ = enrich.fingerprint_columns(sig, F.col("request_id"))
    subject = F.coalesce(V.field(sig, "SubjectDN"), F.lit(""))
    issuer_dn = F.coalesce(V.field(sig, "Issuer"), F.lit(""))
    self_signed = F.coalesce(V.field(sig, "Certificate") == enrich.SELF_SIGNED_MARK, F.lit(False))
    organization = dn.gateway_rule(subject, "O", "Personal")
    source_id = request_source_id()
    return accepted.select(
        stable_key(source_id, F.col("body_hash"), F.lit(0)).alias("verification_id"),
        status["doc_id"].alias("doc_id"),
        fingerprint.alias("fingerprint"),
        F.coalesce(V.first_text(sig, "Signer ", "Signer"), F.lit("Unknown")).alias("signer_name"),
        F.coalesce(V.text(sig, "Serial Number"), F.lit("N/A")).alias("signer_serial"),
        organization.alias("signer_org"), dn.gateway_rule(subject, "C").alias("signer_country"),
        subject.alias("subject_dn_value"),
        issuer_dn.alias("issuer_dn_key"),
        F.when(self_signed, F.lit(SELF_SIGNED_ISSUER)).otherwise(dn.gateway_rule(issuer_dn, "CN")).alias("issuer_cn"),
        dn.gateway_rule(issuer_dn, "O").alias("issuer_o"), dn.gateway_rule(issuer_dn, "C").alias("issuer_c"),
        F.coalesce(V.first_text(sig, "Signature Algorithm", "SignatureAlgorithm"),
                   F.lit(enrich.DEFAULT_ALGORITHM)).alias("issuer_algo"),
        organization.alias("corpo_name"),
        F.lit(200).alias("status_code"), F.col("status").alias("status_type"),
        F.lit(GATEWAY_INTEGRITY_DESC).alias("integrity_desc"),
        F.lit(None).cast("string").alias("error_message"), rollup["reason"].alias("reason"),
        F.lit(DEFAULT_LOCATION).alias("location"), _wib_text(wib).alias("local_timestamp"),
        status["is_trusted"].alias("is_trusted"), F.lit(0).alias("is_expired"),
        F.lit(GATEWAY_VALIDITY_DAYS).alias("validity_days"), rollup["ltv_status"].alias("ltv_status"),
        status["tsa_status"].alias("tsa_status"), status["hash_status"].alias("hash_status"),
        F.lit(GATEWAY_SIG_STATUS).alias("sig_status"), F.lit(GATEWAY_CHAIN_STATUS).alias("chain_status"),
        wib.alias("signing_time"), wib.alias("ingested_at"), F.to_date(wib).alias("signing_date"),
        F.lit("document").alias("grain"),
        F.struct(_utc_wall(F.col("received_at")).alias("source_time"), source_id.alias("source_id"),
                 F.lit(0).alias("pos")).alias("arrival"),
    )


# ---- dimension rows from a batch ---------------------------------------------------------------

def _first_arrival(batch: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per ``key``: the attributes of its earliest arrival."""
    order = F.struct(F.col("arrival.source_time"), F.col("arrival.source_id"), F.col("arrival.pos"))
    picked = batch.groupBy(key).agg(F.min_by(F.struct(*cols), order).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in cols])


def new_signers(batch: DataFrame, stored: DataFrame) -> DataFrame:
    first = _first_arrival(batch, "fingerprint", ["signer_name", "signer_serial", "signer_org",
                                                  "signer_country", "subject_dn_value"])
    rows = first.select(
        sha1_upper(F.col("fingerprint")).alias("signer_key"), F.col("signer_name").alias("common_name"),
        F.col("signer_serial").alias("serial_number"), F.col("signer_org").alias("organization"),
        F.col("signer_country").alias("country"), F.col("fingerprint").alias("sha1_fingerprint"),
        F.col("subject_dn_value").alias("full_subject_dn"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_until"))
    return rows.join(stored.select("sha1_fingerprint"), "sha1_fingerprint", "left_anti").select(
        *SCHEMAS["dim_signer"].fieldNames())


def new_issuers(batch: DataFrame, stored: DataFrame, whitelist: DataFrame) -> DataFrame:
    first = _first_arrival(batch, "issuer_dn_key", ["issuer_cn", "issuer_o", "issuer_c", "issuer_algo"])
    first = with_accreditation(first, whitelist)
    rows = first.select(
        sha1_upper(F.col("issuer_dn_key")).alias("issuer_key"), F.col("issuer_dn_key").alias("full_distinguished_name"),
        F.col("issuer_cn").alias("common_name"), F.col("issuer_o").alias("organization"),
        F.col("issuer_c").alias("country"), F.col("issuer_algo").alias("sig_algo"),
        F.col("is_accredited").cast("int").alias("is_accredited"))
    return rows.join(stored.select("full_distinguished_name"), "full_distinguished_name", "left_anti")


def corporate_row(name: Column) -> list[Column]:
    return [sha1_upper(name).alias("corpo_key"), name.alias("corpo_name"),
            F.upper(F.substring(name, 1, 3)).alias("corpo_code")]


def new_companies(batch: DataFrame, stored: DataFrame) -> DataFrame:
    names = batch.select("corpo_name").filter(F.col("corpo_name").isNotNull()).distinct()
    rows = names.select(*corporate_row(F.col("corpo_name")))
    return rows.join(stored.select("corpo_name"), "corpo_name", "left_anti")


def dates_of(facts: DataFrame) -> DataFrame:
    cols = date_columns(F.col("signing_time"))
    return facts.select(*[c.alias(n) for n, c in cols.items()]).filter(F.col("date_key").isNotNull()).distinct()


def new_dates(facts: DataFrame, stored: DataFrame) -> DataFrame:
    return dates_of(facts).join(stored.select("date_key"), "date_key", "left_anti")


def integrity_rows(batch: DataFrame) -> DataFrame:
    return batch.select(
        sha1_upper(F.concat(F.col("verification_id"), F.lit("|integrity"))).alias("integrity_key"),
        F.col("status_code").cast("int").alias("status_code"), "status_type", "integrity_desc",
        "error_message", "reason", "location", "local_timestamp", "signing_date")


def fact_rows(batch: DataFrame, signers: DataFrame, issuers: DataFrame, companies: DataFrame) -> DataFrame:
    """Facts with their dimension keys resolved against the stored dimensions."""
    keyed = (batch
             .join(signers.select(F.col("sha1_fingerprint").alias("fingerprint"), "signer_key"), "fingerprint", "left")
             .join(issuers.select(F.col("full_distinguished_name").alias("issuer_dn_key"), "issuer_key"),
                   "issuer_dn_key", "left")
             .join(companies.select("corpo_name", "corpo_key"), "corpo_name", "left"))
    return keyed.select(
        "verification_id", "doc_id",
        F.coalesce(F.col("signer_key"), sha1_upper(F.col("fingerprint"))).alias("signer_key"),
        F.coalesce(F.col("issuer_key"), sha1_upper(F.col("issuer_dn_key"))).alias("issuer_key"),
        date_columns(F.col("signing_time"))["date_key"].alias("date_key"),
        "corpo_key",
        sha1_upper(F.concat(F.col("verification_id"), F.lit("|integrity"))).alias("integrity_key"),
        "is_trusted", "is_expired", "validity_days", "ltv_status", "tsa_status", "hash_status", "sig_status",
        "chain_status", "signing_time", "ingested_at", "signing_date", "grain", "arrival")


def load_batch(wh: Warehouse, batch: DataFrame, resumed: DataFrame | None = None) -> DataFrame:
    """Append a batch to the warehouse; returns the facts added by this call.

    ``resumed`` lists the sources (``source_id``) of which an earlier load may have left facts.
    """
    # A listing may name a file twice.
    fresh = batch.dropDuplicates(["verification_id"])
    evidence = None
    if resumed is not None:
        left = wh.added("fact_verifications").join(resumed, F.col("arrival.source_id") == F.col("source_id"), "left_semi")
        fresh = fresh.join(left.select("verification_id"), "verification_id", "left_anti")
        evidence = wh.added("dim_integrity").select("integrity_key")
    fresh = written_once(fresh, "load-batch")
    wh.append("dim_signer", new_signers(fresh, wh.read("dim_signer")))
    wh.append("dim_issuer", new_issuers(fresh, wh.read("dim_issuer"), wh.read("provider_whitelist")))
    wh.append("dim_corporate", new_companies(fresh, wh.read("dim_corporate")))
    wh.append("dim_date", new_dates(fresh, wh.read("dim_date")))
    facts = fact_rows(fresh, wh.read("dim_signer"), wh.read("dim_issuer"), wh.read("dim_corporate"))
    integrity = integrity_rows(fresh)
    wh.append("dim_integrity", integrity if evidence is None else integrity.join(evidence, "integrity_key", "left_anti"))
    wh.append("fact_verifications", facts)
    return facts


def load_new_sources(wh: Warehouse, sources: DataFrame, to_batch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Load the sources that the ledger does not list as loaded; returns the facts added.

    ``sources`` has ``source_id`` and ``content_hash`` besides what ``to_batch`` reads.  A changed
    file is a new source.
    """
    keys = ["source_id", "content_hash"]
    ledger = wh.read("loaded_sources").groupBy(*keys).agg(F.max("finished").alias("finished"))
    new = sources.join(ledger.filter("finished"), keys, "left_anti")
    listed = new.select(*keys).distinct().join(ledger, keys, "left")
    listed = written_once(listed, "new-sources")
    resumed = listed.filter(F.col("finished").isNotNull()).select("source_id")
    begun = listed.select(*keys, F.lit(False).alias("finished"))
    wh.append("loaded_sources", begun)
    facts = load_batch(wh, to_batch(new), None if resumed.isEmpty() else resumed)
    wh.append("loaded_sources", begun.withColumn("finished", F.lit(True)))
    return facts


def load_signature_facts(files: DataFrame, wh: Warehouse, as_of_wib: Column, as_of_ms: int,
                         tenant_name: str) -> DataFrame:
    """Load every new staged file, verifier envelope or signed PDF: one fact per signature."""
    sources = files.select("*", file_source_id().alias("source_id"), F.sha2("content", 256).alias("content_hash"))
    return load_new_sources(wh, sources, lambda new: signature_batch(
        new.drop("source_id", "content_hash"), wh.read("provider_whitelist"), as_of_wib, as_of_ms, tenant_name))


def load_document_facts(requests: DataFrame, wh: Warehouse) -> DataFrame:
    """Load every new gateway request: one fact per document."""
    sources = requests.select("*", request_source_id().alias("source_id"), F.sha2(F.col("body").cast("binary"), 256).alias("content_hash"))
    return load_new_sources(wh, sources, document_batch)


# ---- dimension previews used by the reports ------------------------------------------------------

def issuer_rows_from_envelopes(entries: DataFrame, stored: DataFrame, whitelist: DataFrame) -> DataFrame:
    """New issuer rows for envelope DNs not stored yet (failure rows excluded)."""
    ok = entries.filter(~F.col("failed"))
    dn_value = F.coalesce(F.col("issuer_dn"), F.lit("None"))
    order = F.struct("modification_time", "path", "pos")
    first = ok.groupBy(dn_value.alias("dn")).agg(F.min_by(F.col("sig_algo"), order).alias("algo"))
    first = first.join(stored.select(F.col("full_distinguished_name").alias("dn")), "dn", "left_anti")
    matches = enrich.accredited_matches(first.select("dn"), whitelist)
    out = first.join(matches, "dn", "left")
    return out.select(
        sha1_upper(F.col("dn")).alias("issuer_key"), F.col("dn").alias("full_distinguished_name"),
        dn.file_rule(F.col("dn"), "CN").alias("common_name"), dn.file_rule(F.col("dn"), "O").alias("organization"),
        dn.file_rule(F.col("dn"), "C").alias("country"),
        F.coalesce(F.col("algo"), F.lit(enrich.DEFAULT_ALGORITHM)).alias("sig_algo"),
        F.coalesce((F.size("matched") > 0).cast("int"), F.lit(0)).alias("is_accredited"))


def company_rows_from_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """New company rows from the signer organizations of gateway requests."""
    subject = V.field(F.col("first_sig"), "SubjectDN")
    names = requests.select(dn.gateway_rule(F.coalesce(subject, F.lit("")), "O", "Personal").alias("corpo_name"))
    names = names.distinct().join(stored.select("corpo_name"), "corpo_name", "left_anti")
    return names.select(*corporate_row(F.col("corpo_name")))


# ---- integrity audit -----------------------------------------------------------------------------

FOREIGN_KEYS = (("signer_key", "dim_signer"), ("issuer_key", "dim_issuer"), ("date_key", "dim_date"),
                ("corpo_key", "dim_corporate"), ("integrity_key", "dim_integrity"))
UNIQUE_KEYS = (("dim_signer", "sha1_fingerprint"), ("dim_issuer", "full_distinguished_name"),
               ("dim_corporate", "corpo_name"))


def audit_warehouse(spark, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Orphaned foreign keys, duplicated unique keys and missing tables."""
    schema = "check string, table_name string, column_name string, n bigint"
    parts = [spark.createDataFrame([("missing_table", name, None, None)
                                    for name, df in tables.items() if df is None], schema)]
    fact = tables.get("fact_verifications")
    if fact is not None:
        for column, dim in FOREIGN_KEYS:
            dim_df = tables.get(dim)
            if dim_df is None:
                continue
            keys = fact.select(F.col(column).alias("_k")).filter(F.col("_k").isNotNull())
            orphans = keys.join(dim_df.select(F.col(column).alias("_k")), "_k", "left_anti")
            parts.append(orphans.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit("orphan").alias("check"), F.lit("fact_verifications").alias("table_name"),
                F.lit(column).alias("column_name"), F.col("n").cast("bigint")))
    for dim, column in UNIQUE_KEYS:
        dim_df = tables.get(dim)
        if dim_df is None:
            continue
        parts.append(dim_df.agg((F.count(F.lit(1)) - F.count_distinct(column)).alias("n")).select(
            F.lit("duplicate").alias("check"), F.lit(dim).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("n").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_audit(audit: DataFrame) -> None:
    """Raise an error unless an audit found every table, no orphan and no duplicate."""
    faults = audit.filter(F.col("n").isNull() | (F.col("n") > 0)).collect()  # a row per table and key at most
    if faults:
        raise ValueError("the warehouse has faults: " + "; ".join(
            f"{f['check']} {f['table_name']}.{f['column_name']}: {f['n']}" for f in faults))
