"""The staging folder: admitted files and the verifier envelopes inside them.

A staging listing has one row per file (``path``, ``modification_time``,
``length``, ``content``), exactly what Spark's ``binaryFile`` source gives;
:func:`read_staging_folder` reads a real folder that way.

Verifier envelopes are JSON objects: ``code``, ``timestamp`` (epoch ms),
``message``, ``success`` and a ``data`` array of signature entries whose keys
come in several spellings.  :func:`parse_envelopes` gives one row per entry,
or one failure row per envelope without usable data, with every field already
mapped to its canonical name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigaudit.functions import variant as V

# Failure-row constants written for an envelope without usable signatures.
FAILURE_ISSUER = "-"
FAILURE_SERIAL = "-"
FAILURE_LTV = "Not Support LTV"
FAILURE_HASH = "Invalid"
FAILURE_SIGNATURE = "invalid"
FAILURE_TIMESTAMP_SIGNATURE = "N/A"
FAILURE_CHAIN = "not verified"
FAILURE_CERT_STATUS = "Untrusted"
DEFAULT_ENVELOPE_CODE = 500

# Canonical entry fields and the keys that feed them, first present wins.
ENTRY_ALIASES = {
    "signer": ("Signer", "Signer "),
    "subject_dn": ("SubjectDN",),
    "issuer_dn": ("Issuer",),
    "issuer_full_dn": ("Issuer Distinguished Name", "Issuer"),
    "serial_number": ("Serial Number", "SerialNumber"),
    "sig_algo": ("Signature Algorithm", "SignatureAlgorithm"),
    "validity": ("Validity",),
    "ltv": ("LTV",),
    "hash_text": ("File hash Validation", "FilehashValidation"),
    "signature": ("Signature",),
    "ts_signature": ("timestamp signature", "timestampsignature"),
    "chain": ("Verify_Certificate_Chain",),
    "cert_status": ("Certificate Status",),
    "tsa_info": ("TSA Info", "TSA"),
    "error_message": ("Error Undefined", "reason", "message"),
    "reason": ("reason", "Reason"),
    "location": ("location", "Location"),
    "local_timestamp": ("local_timestamp", "LocalTimestamp"),
    "supplied_fingerprint": ("SHA-1 Fingerprint",),
}

STAGING_ROOT = "/staging/"


def read_staging_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level files of a staging folder as a listing table."""
    listing = spark.read.format("binaryFile").load(folder)
    return listing.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def _scan_columns(staging_root: str) -> tuple:
    """(file name, skipped flag, kind) for a listing row."""
    name = F.substring_index(F.col("path"), "/", -1)
    # What follows the first staging root: a later folder may bear the same name.
    relative = F.col("path").substr(F.locate(staging_root, F.col("path")) + F.lit(len(staging_root)), F.length("path"))
    nested = F.col("path").contains(staging_root) & relative.contains("/")
    skipped = (nested | name.startswith("~$") | name.startswith(".")
               | F.lower(name).endswith(".tmp"))
    ext = F.lower(F.substring_index(name, ".", -1))
    kind = (F.when(name.contains(".") & (ext == "json"), F.lit("json"))
            .when(name.contains(".") & (ext == "pdf"), F.lit("pdf"))
            .otherwise(F.lit("reject")))
    return name, skipped, kind


def scan_staging(files: DataFrame, staging_root: str = STAGING_ROOT) -> DataFrame:
    """Admit top-level files and tag their kind (``json``, ``pdf`` or ``reject``).

    Skipped (no row): files in a sub-folder of the staging root, names
    starting with ``~$`` or ``.``, and ``*.tmp`` in any case.
    """
    name, skipped, kind = _scan_columns(staging_root)
    return files.filter(~skipped).select("path", name.alias("file_name"), kind.alias("kind"),
                                        "modification_time", "length")


def admitted_files(files: DataFrame, wanted_kind: str, staging_root: str = STAGING_ROOT) -> DataFrame:
    """Listing rows (content included) admitted with the given kind, in one pass."""
    _, skipped, kind = _scan_columns(staging_root)
    return files.filter(~skipped & (kind == wanted_kind))


def _utf8_text(content: Column) -> Column:
    """File bytes as text; NULL when they are not valid UTF-8."""
    text = content.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _envelopes(files: DataFrame) -> DataFrame:
    """Admitted JSON files with their parsed envelope (NULL when unreadable)."""
    parsed = admitted_files(files, "json").select(
        "path", "modification_time", F.sha2(F.col("content"), 256).alias("content_hash"),
        V.parse_json_text(_utf8_text(F.col("content"))).alias("env"))
    return parsed.withColumn("env", V.only_objects(F.col("env")))


def envelope_rejects(files: DataFrame) -> DataFrame:
    """Admitted JSON files that are not one valid JSON object."""
    return _envelope_items(files).filter(F.col("pos").isNull()).select(
        "path", F.lit("not a single valid JSON object").alias("reason"))


def _code(value_present: Column, value: Column) -> Column:
    return F.when(value_present, value)


def _map_text(m: Column, *keys: str) -> Column:
    """First present, non-empty value among ``keys`` of a text map."""
    return F.coalesce(*[F.nullif(m.getItem(k), F.lit("")) for k in keys])


def _item(failed: bool, entry: Column) -> Column:
    return F.struct(F.lit(failed).alias("failed"), entry.alias("entry"))


def _envelope_items(files: DataFrame) -> DataFrame:
    """Every admitted JSON file exploded into its entry items.

    A readable envelope gives one row per usable entry, or one row with a
    NULL entry when it has none; an unreadable file gives one row with a NULL
    ``pos``.  Each item carries its own ``failed`` flag.  Readable and
    unreadable files, and failure and entry rows, are told apart by columns
    the explode produces, never by a filter on the parsed value: such a
    filter would be inlined, parsing every file several times.
    """
    env = _envelopes(files)
    e = F.col("env")
    success = F.lower(V.field(e, "success", "string")) == "true"
    data = V.field(e, "data", "array<variant>")
    usable = F.coalesce(success & (F.size(data) > 0), F.lit(False))
    env_code = F.when(V.has_key(e, "code"), V.field(e, "code", "string").try_cast("int")).otherwise(F.lit(DEFAULT_ENVELOPE_CODE))
    base = env.select(
        "path", "modification_time", "content_hash",
        env_code.alias("env_code"),
        V.field(e, "timestamp", "bigint").alias("event_ms"),
        V.first_text(e, "reason", "message").alias("env_error"),
        V.text(e, "reason").alias("env_reason"), V.text(e, "location").alias("env_location"),
        V.text(e, "local_timestamp").alias("env_local_timestamp"),
        F.when(e.isNull(), F.lit(None))
        .when(usable, F.transform(data, lambda entry: _item(False, entry)))
        .otherwise(F.array(_item(True, F.lit(None).cast("variant")))).alias("_items"))
    rows = base.select("*", F.posexplode_outer("_items").alias("pos", "_item")).drop("_items")
    return rows.select("*", F.col("_item.failed").alias("failed"), F.col("_item.entry").alias("entry")) \
        .drop("_item")


def parse_envelopes(files: DataFrame) -> DataFrame:
    """One row per signature entry (or failure row) of every readable envelope."""
    return parse_json_files(files).filter(F.col("pos").isNotNull())


def parse_json_files(files: DataFrame) -> DataFrame:
    """The rows of :func:`parse_envelopes`, and one with a NULL ``pos`` for each unreadable file.

    Each entry object is converted once into a text map, so the dozens of
    alias lookups are map accesses instead of repeated JSON path walks.
    """
    rows = _envelope_items(files).withColumn("_m", F.try_variant_get(F.col("entry"), "$", "map<string,string>")).drop("entry")
    m = F.col("_m")
    failed = F.col("failed")
    cols = {name: _map_text(m, *keys) for name, keys in ENTRY_ALIASES.items()}
    entry_code = F.when(F.map_contains_key(m, "code"), m.getItem("code").try_cast("int")) \
        .otherwise(F.col("env_code"))
    fixed = {
        "issuer_dn": F.lit(FAILURE_ISSUER), "issuer_full_dn": F.lit(FAILURE_ISSUER),
        "serial_number": F.lit(FAILURE_SERIAL), "ltv": F.lit(FAILURE_LTV),
        "hash_text": F.lit(FAILURE_HASH), "signature": F.lit(FAILURE_SIGNATURE),
        "ts_signature": F.lit(FAILURE_TIMESTAMP_SIGNATURE), "chain": F.lit(FAILURE_CHAIN),
        "cert_status": F.lit(FAILURE_CERT_STATUS),
        "error_message": F.col("env_error"), "reason": F.col("env_reason"),
        "location": F.col("env_location"), "local_timestamp": F.col("env_local_timestamp"),
    }
    selected = [F.when(failed, fixed.get(name, F.lit(None).cast("string"))).otherwise(col).alias(name)
                for name, col in cols.items()]
    return rows.select(
        "path", F.col("pos").cast("int").alias("pos"), "failed",
        F.when(failed, F.col("env_code")).otherwise(entry_code).cast("int").alias("code"),
        "event_ms", *selected, "modification_time", "content_hash")


def envelope_records(files: DataFrame) -> DataFrame:
    """Every item of the ``data`` array of each admitted JSON envelope, as
    its own JSON text with the keys in written order (``path``, ``pos``,
    ``record``).  Envelopes without a ``data`` array give no rows; they are
    dropped after the explode, so each file is parsed once."""
    text = V.strip_bom(_utf8_text(F.col("content")))
    data = F.from_json(text, "struct<data: array<string>>").getField("data")
    items = admitted_files(files, "json").select("path", F.posexplode_outer(data).alias("pos", "record"))
    return items.filter(F.col("pos").isNotNull())


ENVELOPE_COLUMNS = ("path", "pos", "failed", "code", "event_ms", "signer", "serial_number",
                    "issuer_dn", "validity", "ltv")


def read_envelopes(files: DataFrame, rejects_path: str | None = None) -> DataFrame:
    """The envelope rows in their reporting columns.

    With ``rejects_path``, the admitted JSON files that are not one valid
    JSON object are first written there (``path``, ``reason``), replacing
    what an earlier run of the same job wrote.
    """
    if rejects_path is not None:
        envelope_rejects(files).write.mode("overwrite").parquet(rejects_path)
    return parse_envelopes(files).select(*ENVELOPE_COLUMNS)
