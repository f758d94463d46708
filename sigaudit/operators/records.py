"""Verifier record dumps as tables.

A dump is a list of JSON records (one signature entry each) as the verifier
emits them.  :func:`read_record_dump` turns it into a table with one text
column per key.  Key names are trimmed, because the verifier writes some with
stray spaces (``Signer ``); keys that trim to the same name become one column
whose value is the first non-NULL among them, in order of first appearance.
Columns come in the order their keys first appear.  An empty dump gives the
fixed set of entry columns below.

The set of keys is the table's schema, so it is discovered first, as
``spark.read.json`` infers a schema: the distinct key names (not the records)
are gathered with a partial aggregate and brought to the driver.  Each record
is then parsed once into a text map and every column is a map lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigaudit.functions import variant as V

# Columns of an empty dump: the entry fields every verifier record carries.
EMPTY_DUMP_COLUMNS = ("code", "Signer", "SubjectDN", "Issuer", "Serial Number", "Validity", "LTV")


def dump_key_order(records: DataFrame, record_col: str = "record",
                   order_cols: Sequence[str] = ()) -> list[str]:
    """Distinct top-level keys of the records, in order of first appearance."""
    keys = records.select(*order_cols, F.posexplode(F.json_object_keys(F.col(record_col))).alias("_kpos", "_key"))
    first = keys.groupBy("_key").agg(F.min(F.struct(*order_cols, "_kpos")).alias("_first"))
    return [row["_key"] for row in first.orderBy("_first").select("_key").collect()]


def read_record_dump(records: DataFrame, record_col: str = "record",
                     order_cols: Sequence[str] = ()) -> DataFrame:
    """One row per record and one text column per trimmed key.

    ``records`` holds one JSON text per row in ``record_col``; ``order_cols``
    give the order of the records in the dump (first appearance of a key is
    judged by them).  A record that is not a JSON object gives a row of NULLs.
    Nested values come back as JSON text.
    """
    raw_keys = dump_key_order(records, record_col, order_cols)
    if not raw_keys:
        return records.select(*[F.lit(None).cast("string").alias(name) for name in EMPTY_DUMP_COLUMNS])
    # Spark and Parquet tell columns apart ignoring case, so such keys share one
    # column under the spelling that comes first.
    columns: dict[str, list[str]] = {}
    names: dict[str, str] = {}
    for key in raw_keys:
        columns.setdefault(names.setdefault(key.strip().lower(), key.strip()), []).append(key)
    parsed = V.only_objects(V.parse_json_text(F.col(record_col)))
    mapped = records.select(F.try_variant_get(parsed, "$", "map<string,string>").alias("_m"))
    return mapped.select(*[F.coalesce(*[F.col("_m").getItem(k) for k in keys]).alias(name)
                           for name, keys in columns.items()])
