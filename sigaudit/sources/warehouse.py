"""The signature-audit warehouse: a folder of Parquet tables with fixed schemas.

Five dimensions and one fact form a star schema, plus the provider whitelist
and the cleaned crawl table.  The fact and the integrity dimension (one row
per fact) are partitioned by ``signing_date`` so that date-range reports read
only the days they need; dimension tables are small and unpartitioned.

A warehouse may stand on a base: a folder of tables that are read in place and never
written or copied.  New rows go to the warehouse's own folder, and every table is both together.

Writes only ever append.  A ledger of loaded sources tells which files and requests are new (see
:mod:`sigaudit.operators.loaders`), so a repeated or retried load converges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigaudit.sources.tables import table_path

S, I, L = T.StringType(), T.IntegerType(), T.LongType()
NTZ, TS, D = T.TimestampNTZType(), T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


ARRIVAL = _schema(("source_time", NTZ), ("source_id", S), ("pos", I))

SCHEMAS = {
    "dim_signer": _schema(
        ("signer_key", S), ("common_name", S), ("serial_number", S), ("organization", S), ("country", S),
        ("sha1_fingerprint", S), ("full_subject_dn", S), ("valid_from", NTZ), ("valid_until", NTZ)),
    "dim_issuer": _schema(
        ("issuer_key", S), ("full_distinguished_name", S), ("common_name", S), ("organization", S),
        ("country", S), ("sig_algo", S), ("is_accredited", I)),
    "dim_date": _schema(
        ("date_key", L), ("full_date", D), ("month_name", S), ("year", I), ("day", I), ("hour", I)),
    "dim_corporate": _schema(("corpo_key", S), ("corpo_name", S), ("corpo_code", S)),
    "dim_integrity": _schema(
        ("integrity_key", S), ("status_code", I), ("status_type", S), ("integrity_desc", S),
        ("error_message", S), ("reason", S), ("location", S), ("local_timestamp", S), ("signing_date", D)),
    "fact_verifications": _schema(
        ("verification_id", S), ("doc_id", S), ("signer_key", S), ("issuer_key", S), ("date_key", L),
        ("corpo_key", S), ("integrity_key", S), ("is_trusted", I), ("is_expired", I), ("validity_days", I),
        ("ltv_status", S), ("tsa_status", S), ("hash_status", S), ("sig_status", S), ("chain_status", S),
        ("signing_time", NTZ), ("ingested_at", NTZ), ("signing_date", D), ("grain", S), ("arrival", ARRIVAL)),
    "provider_whitelist": _schema(("psre_name", S), ("is_active", I)),
    "crawl_clean": _schema(
        ("timestamp", NTZ), ("psre_name", S), ("file_name", S), ("source_url", S), ("status", S),
        ("fetch_date", D), ("file_type", S)),
    # One row when a load of a source begins, and one when it is done.
    "loaded_sources": _schema(("source_id", S), ("content_hash", S), ("finished", T.BooleanType())),
}

PARTITIONS = {"fact_verifications": ("signing_date",), "dim_integrity": ("signing_date",),
              "crawl_clean": ("fetch_date",)}

STAR_TABLES = ("dim_signer", "dim_issuer", "dim_date", "dim_corporate", "dim_integrity", "fact_verifications")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    base: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """The whole table: what the base holds, and what was added."""
        source = self.base and table_path(self.base, name)
        if not source or not path_exists(self.spark, source):
            return self.added(name)
        stored = self.spark.read.parquet(source)
        return stored.select(*[stored[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]).unionByName(self.added(name))

    def added(self, name: str) -> DataFrame:
        """The rows written to this warehouse, without its base."""
        schema = SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    def append(self, name: str, rows: DataFrame) -> None:
        schema, parts = SCHEMAS[name], PARTITIONS.get(name)
        if parts:
            # Few files a day, while a day with very many rows is still split over tasks.
            rows = rows.hint("rebalance", *parts)
        writer = rows.select(*schema.fieldNames()).write.mode("append")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(name))

    def create(self, name: str, rows: DataFrame | None = None) -> None:
        """Write a table that does not exist yet: ``rows``, or none."""
        schema, parts = SCHEMAS[name], PARTITIONS.get(name, ())
        if rows is None:
            rows = self.spark.createDataFrame([], schema)
        elif parts:
            rows = rows.hint("rebalance", *parts)
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        typed.write.mode("errorifexists").partitionBy(*parts).parquet(self.path(name))

    def register_views(self) -> list[str]:
        """Expose every table to SQL as a temporary view of the same name."""
        names = []
        for name in SCHEMAS:
            if self.exists(name):
                self.read(name).createOrReplaceTempView(name)
                names.append(name)
        return names


def open_warehouse(spark: SparkSession, root: str, base: str | None = None) -> Warehouse:
    """Open the warehouse at ``root``: create missing tables and register SQL views.

    ``base`` is a folder of ``<name>.parquet`` tables on which the warehouse stands; the list of
    accredited providers comes from there too.
    """
    wh = Warehouse(spark, root, base)
    for name in SCHEMAS:
        if not wh.exists(name):
            wh.create(name)
    wh.register_views()
    return wh
