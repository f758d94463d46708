"""Reading warehouse and raw-input tables stored as Parquet.

Every table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of part
files).  Columns that hold UTC instants are stored as wall-clock timestamps;
:func:`read_table` turns them into Spark ``TIMESTAMP`` values so that callers
compare instants with instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigaudit.functions.timecols import utc_wall_to_instant

# Columns that carry UTC instants, per table.  Everything else that is a
# timestamp is WIB wall-clock time and stays TIMESTAMP_NTZ.
INSTANT_COLUMNS = {
    "staged_files": ("modification_time",),
    "staged_pdfs": ("modification_time",),
    "gateway_requests": ("received_at",),
    "file_arrivals": ("ts",),
    "stored_pages": ("captured_at",),
    "staging_manifest": ("modified_at",),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table, with instant columns typed as ``TIMESTAMP``."""
    df = spark.read.parquet(table_path(base_dir, name))
    for column in INSTANT_COLUMNS.get(name, ()):
        if isinstance(df.schema[column].dataType, T.TimestampNTZType):
            df = df.withColumn(column, utc_wall_to_instant(column))
    return df


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, name) for name in names]


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table as a file stream (new files are picked up as they land).

    A table stored as a folder streams that folder; a table stored as one
    file streams its parent folder filtered to that file name.  Instant
    columns are typed as in :func:`read_table`.
    """
    from sigaudit.sources.warehouse import path_exists  # local: warehouse imports this module's peers

    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if path_exists(spark, path) and fs.getFileStatus(hadoop_path).isDirectory():
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    for column in INSTANT_COLUMNS.get(name, ()):
        if isinstance(schema[column].dataType, T.TimestampNTZType):
            df = df.withColumn(column, utc_wall_to_instant(column))
    return df
