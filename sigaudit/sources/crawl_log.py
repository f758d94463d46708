"""Reading and writing the crawl log and the cleaned crawl table.

The crawl log is append-only CSV text: a folder with one header file and the
part files of every append, so earlier rows are never rewritten.  The cleaned
table is Parquet partitioned by ``fetch_date``.  Each refresh writes a new
version beside the earlier ones, and readers take the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigaudit.operators.crawl import CLEAN_LOG_SCHEMA, LOG_COLUMNS
from sigaudit.sources.versions import exists, locate, newest_version, next_version

TEXT_LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOG_COLUMNS])


#: The file that holds the header line; it sorts before the part files.
HEADER_FILE = "header.csv"
#: How values are quoted, so that line breaks, quotes and outer spaces survive.
QUOTING = {"escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_crawl_log_text(spark: SparkSession, path: str) -> DataFrame:
    """The raw log as text columns.

    A missing log reads as an empty table.  A file or folder that
    :func:`append_crawl_log` did not begin has its header checked by name: when
    it lacks one of the five columns, it keeps its own columns, which the report
    reader turns into an empty result.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], TEXT_LOG_SCHEMA)
    if exists(spark, f"{path}/{HEADER_FILE}"):
        return (spark.read.schema(TEXT_LOG_SCHEMA).options(**QUOTING).option("multiLine", True)
                .option("pathGlobFilter", "part-*").csv(path))
    return (spark.read.option("header", True).option("escape", '"')
            .option("inferSchema", False).csv(path))


def append_crawl_log(lines: DataFrame, path: str) -> None:
    """Append log lines (five text columns) to the CSV log at ``path``.

    The first append writes the header line, in a file of its own; every append
    adds part files without one.  The files joined in order of their names are
    one CSV file, and the log grows by exactly the appended rows.
    """
    files, header = locate(lines.sparkSession, f"{path}/{HEADER_FILE}")
    if not files.exists(header):
        out = files.create(header, False)
        out.write(bytearray(",".join(LOG_COLUMNS) + "\n", "utf-8"))
        out.close()
    (lines.select(*[F.col(c).cast("string") for c in LOG_COLUMNS])
     .write.mode("append").options(**QUOTING).csv(path))


def read_crawl_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the cleaned crawl table, or an empty table when there is none."""
    version = newest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], CLEAN_LOG_SCHEMA)
    table = spark.read.schema(CLEAN_LOG_SCHEMA).parquet(version)
    return table.select(*CLEAN_LOG_SCHEMA.fieldNames())


def refresh_crawl_table(clean: DataFrame, path: str) -> DataFrame:
    """Replace the cleaned table with ``clean``; leave it alone when empty.

    The rows go into a version of their own, which counts once Spark has marked
    it complete: a refresh that fails leaves the table as it was, and so does one
    that is still running.  Earlier versions stay for readers that began with them.
    Returns the table as stored afterwards.
    """
    spark = clean.sparkSession
    if not clean.isEmpty():
        (clean.select(*CLEAN_LOG_SCHEMA.fieldNames()).hint("rebalance", "fetch_date")
         .write.partitionBy("fetch_date").parquet(next_version(spark, path)))
    return read_crawl_table(spark, path)
